, m AS (
    SELECT a.property_id, a.as_of, sum(o.total_revenue) AS revenue, sum(o.total_rooms) AS room_nights
    FROM anchors a JOIN otb o ON o.property_id = a.property_id
        AND year(o.stay_date) = year(a.as_of) AND month(o.stay_date) = month(a.as_of)
    GROUP BY ALL
),
x AS (
    SELECT m.property_id, CAST(day(last_day(m.as_of)) - day(m.as_of) AS INTEGER) AS days_left,
           CASE WHEN b.revenue IS NOT NULL THEN greatest(0, b.revenue - m.revenue) END::DECIMAL(28,2) AS revenue_gap,
           CASE WHEN b.room_nights IS NOT NULL THEN greatest(0, b.room_nights - m.room_nights) END::BIGINT AS rn_gap
    FROM m LEFT JOIN budget b ON b.property_id = m.property_id AND b.month = month(m.as_of)
)
SELECT property_id, days_left, revenue_gap, rn_gap,
       CASE WHEN days_left <> 0 THEN rn_gap::DOUBLE / days_left END AS rn_per_day,
       CASE WHEN revenue_gap IS NULL OR rn_gap IS NULL THEN NULL WHEN rn_gap = 0 THEN 0.0
            ELSE revenue_gap::DOUBLE / rn_gap END AS required_adr
FROM x
