, m AS (
    SELECT a.property_id, a.as_of, CAST(month(a.as_of) AS INTEGER) AS month,
           sum(o.total_revenue)::DECIMAL(28,2) AS revenue, sum(o.total_rooms)::BIGINT AS room_nights
    FROM anchors a JOIN otb o ON o.property_id = a.property_id
        AND year(o.stay_date) = year(a.as_of) AND month(o.stay_date) = month(a.as_of)
    GROUP BY ALL
)
SELECT m.property_id, m.as_of, m.month, m.revenue, m.room_nights,
       CASE WHEN b.revenue <> 0 THEN m.revenue::DOUBLE / b.revenue::DOUBLE * 100 END AS revenue_pct,
       CASE WHEN b.room_nights <> 0 THEN m.room_nights::DOUBLE / b.room_nights * 100 END AS rn_pct,
       CASE WHEN m.room_nights > 0 THEN m.revenue::DOUBLE / m.room_nights ELSE 0 END AS blended_adr
FROM m LEFT JOIN budget b ON b.property_id = m.property_id AND b.month = m.month
