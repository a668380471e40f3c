SELECT property_id, booked_on, count(*)::BIGINT AS bookings, sum(gross_revenue)::DECIMAL(28,2) AS gross_revenue,
       sum(room_revenue)::DECIMAL(28,2) AS room_revenue, sum(room_nights)::BIGINT AS room_nights,
       CASE WHEN sum(room_nights) > 0 THEN sum(room_revenue)::DOUBLE / sum(room_nights) ELSE 0 END AS adr
FROM bookings WHERE booked_on IS NOT NULL GROUP BY ALL
