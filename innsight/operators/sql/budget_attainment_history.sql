, m AS (
    SELECT property_id, CAST(year(stay_date) AS INTEGER) AS year, CAST(month(stay_date) AS INTEGER) AS month,
           sum(total_revenue)::DECIMAL(28,2) AS revenue, sum(total_rooms)::BIGINT AS room_nights
    FROM otb_latest GROUP BY ALL
)
SELECT m.property_id, m.year, m.month, m.revenue, m.room_nights,
       CASE WHEN b.revenue <> 0 THEN m.revenue::DOUBLE / b.revenue::DOUBLE * 100 END AS revenue_pct,
       CASE WHEN b.room_nights <> 0 THEN m.room_nights::DOUBLE / b.room_nights * 100 END AS rn_pct
FROM m LEFT JOIN budget b ON b.property_id = m.property_id AND b.month = m.month
