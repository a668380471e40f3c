, m AS (
    SELECT a.property_id, a.as_of, sum(o.total_revenue) AS revenue
    FROM anchors a JOIN otb o ON o.property_id = a.property_id
        AND year(o.stay_date) = year(a.as_of) AND month(o.stay_date) = month(a.as_of)
    GROUP BY ALL
),
x AS (
    SELECT m.property_id, CAST(day(last_day(m.as_of)) - day(m.as_of) AS INTEGER) AS days_left,
           CASE WHEN b.revenue <> 0 THEN m.revenue::DOUBLE / b.revenue::DOUBLE * 100 END AS revenue_pct
    FROM m LEFT JOIN budget b ON b.property_id = m.property_id AND b.month = month(m.as_of)
)
SELECT property_id, days_left, revenue_pct,
       CASE WHEN days_left = 0 THEN 'month_closed' WHEN revenue_pct >= 90 THEN 'near_target'
            WHEN revenue_pct IS NOT NULL THEN 'behind' END AS status
FROM x
