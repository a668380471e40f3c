, m AS (
    SELECT a.property_id, CAST(month(a.as_of) AS INTEGER) AS month, sum(o.total_revenue) AS revenue, sum(o.total_rooms) AS room_nights
    FROM anchors a JOIN otb o ON o.property_id = a.property_id
        AND year(o.stay_date) = year(a.as_of) AND month(o.stay_date) = month(a.as_of)
    GROUP BY ALL
),
x AS (
    SELECT m.property_id, m.month,
           CASE WHEN b.revenue <> 0 THEN m.revenue::DOUBLE / b.revenue::DOUBLE * 100 END AS revenue_pct,
           CASE WHEN b.room_nights <> 0 THEN m.room_nights::DOUBLE / b.room_nights * 100 END AS rn_pct
    FROM m LEFT JOIN budget b ON b.property_id = m.property_id AND b.month = m.month
)
SELECT property_id, CAST(row_number() OVER (ORDER BY revenue_pct DESC NULLS LAST, property_id) AS INTEGER) AS rank,
       month, revenue_pct, rn_pct
FROM x
