, spine AS (SELECT h.property_id, CAST(m AS INTEGER) AS month FROM hotels h, range(1, 13) r(m)),
t AS (
    SELECT property_id, month, count(*) AS target_rows, bool_or(revenue = 0 OR room_nights = 0) AS zero_target
    FROM budget_targets GROUP BY ALL
),
e AS (SELECT property_id, month, count(*) AS edit_rows FROM budget_edits GROUP BY ALL)
SELECT s.property_id, s.month, coalesce(t.target_rows, 0)::BIGINT AS target_rows, coalesce(t.target_rows, 0) > 0 AS has_target,
       coalesce(e.edit_rows, 0)::BIGINT AS edit_rows, coalesce(t.zero_target, false) AS zero_target
FROM spine s LEFT JOIN t USING (property_id, month) LEFT JOIN e USING (property_id, month)
