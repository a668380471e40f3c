SELECT property_id, CAST(isodow(arrival_on) AS INTEGER) AS weekday, count(*)::BIGINT AS rows, sum(room_nights)::BIGINT AS room_nights,
       sum(room_revenue)::DECIMAL(28,2) AS room_revenue,
       CASE WHEN sum(room_nights) <> 0 THEN sum(room_revenue)::DOUBLE / sum(room_nights) END AS net_adr
FROM bookings WHERE arrival_on IS NOT NULL GROUP BY ALL
