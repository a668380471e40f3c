, m AS (
    SELECT property_id, CAST(year(booked_on) AS INTEGER) AS year, CAST(month(booked_on) AS INTEGER) AS month, market_segment,
           sum(room_revenue)::DECIMAL(28,2) AS room_revenue, sum(room_nights)::BIGINT AS room_nights
    FROM bookings WHERE booked_on IS NOT NULL GROUP BY ALL
)
SELECT c.property_id, c.year, c.month, c.market_segment, c.room_revenue, c.room_nights,
       CASE WHEN c.room_nights > 0 THEN c.room_revenue::DOUBLE / c.room_nights ELSE 0 END AS adr,
       p.room_revenue AS prev_year_room_revenue, p.room_nights AS prev_year_room_nights,
       CASE WHEN p.room_revenue <> 0 THEN (c.room_revenue::DOUBLE - p.room_revenue::DOUBLE) / p.room_revenue::DOUBLE * 100 END AS room_revenue_yoy_pct
FROM m c LEFT JOIN m p ON p.property_id = c.property_id AND p.year = c.year - 1 AND p.month = c.month AND p.market_segment = c.market_segment
