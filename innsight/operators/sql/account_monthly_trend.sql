, a AS (
    SELECT property_id, CAST(year(booked_on) AS INTEGER) AS year, CAST(month(booked_on) AS INTEGER) AS month, account,
           count(*)::BIGINT AS rows, sum(room_nights)::BIGINT AS room_nights, sum(room_revenue)::DECIMAL(28,2) AS room_revenue
    FROM bookings WHERE booked_on IS NOT NULL AND account IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN room_nights <> 0 THEN room_revenue::DOUBLE / room_nights END AS net_adr,
       CASE WHEN sum(room_nights) OVER (PARTITION BY property_id, year, month) <> 0
            THEN room_nights::DOUBLE / sum(room_nights) OVER (PARTITION BY property_id, year, month) * 100 END AS rn_share_pct
FROM a
