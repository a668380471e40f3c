, t AS (SELECT DISTINCT ON (property_id, month) * FROM budget_targets),
rev AS (
    SELECT property_id, month, arg_max(revenue_100m, edited_at) AS revenue_100m
    FROM budget_edits WHERE revenue_100m IS NOT NULL GROUP BY ALL
),
rn AS (
    SELECT property_id, month, arg_max(room_nights, edited_at) AS room_nights
    FROM budget_edits WHERE room_nights IS NOT NULL GROUP BY ALL
)
SELECT t.property_id, t.month,
       coalesce(CAST(rev.revenue_100m * 100000000 AS DECIMAL(18,2)), t.revenue)::DECIMAL(18,2) AS revenue,
       coalesce(rn.room_nights, t.room_nights)::BIGINT AS room_nights, t.adr, t.occ_pct,
       (rev.revenue_100m IS NOT NULL OR rn.room_nights IS NOT NULL) AS edited
FROM t LEFT JOIN rev USING (property_id, month) LEFT JOIN rn USING (property_id, month)
