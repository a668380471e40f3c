, sums AS (
    SELECT property_id, grain, period, count(*) AS bookings, sum(gross_revenue) AS gross_revenue,
           sum(room_revenue) AS room_revenue, sum(room_nights) AS room_nights
    FROM tagged GROUP BY ALL
)
SELECT p.property_id, p.grain, p.period,
       coalesce(s.bookings, 0)::BIGINT AS bookings,
       coalesce(s.gross_revenue, 0)::DECIMAL(28,2) AS gross_revenue,
       coalesce(s.room_revenue, 0)::DECIMAL(28,2) AS room_revenue,
       coalesce(s.room_nights, 0)::BIGINT AS room_nights,
       CASE WHEN coalesce(s.room_nights, 0) > 0 THEN s.room_revenue::DOUBLE / s.room_nights ELSE 0 END AS adr
FROM bounds p LEFT JOIN sums s USING (property_id, grain, period)
