, sums AS (
    SELECT property_id, grain, period, sum(gross_revenue) AS g, sum(room_revenue) AS r, sum(room_nights) AS n
    FROM tagged GROUP BY ALL
),
wide AS (
    SELECT b.property_id, b.grain,
        coalesce(c.g, 0)::DECIMAL(28,2) AS cur_gross_revenue, coalesce(p.g, 0)::DECIMAL(28,2) AS prev_gross_revenue,
        coalesce(c.r, 0)::DECIMAL(28,2) AS cur_room_revenue, coalesce(p.r, 0)::DECIMAL(28,2) AS prev_room_revenue,
        coalesce(c.n, 0)::BIGINT AS cur_room_nights, coalesce(p.n, 0)::BIGINT AS prev_room_nights
    FROM (SELECT DISTINCT property_id, grain FROM bounds) b
    LEFT JOIN sums c ON c.property_id = b.property_id AND c.grain = b.grain AND c.period = 'current'
    LEFT JOIN sums p ON p.property_id = b.property_id AND p.grain = b.grain AND p.period = 'previous'
),
adr AS (
    SELECT *,
        CASE WHEN cur_room_nights > 0 THEN cur_room_revenue::DOUBLE / cur_room_nights ELSE 0 END AS cur_adr,
        CASE WHEN prev_room_nights > 0 THEN prev_room_revenue::DOUBLE / prev_room_nights ELSE 0 END AS prev_adr
    FROM wide
)
SELECT property_id, grain, cur_gross_revenue, prev_gross_revenue,
    CASE WHEN prev_gross_revenue <> 0 THEN (cur_gross_revenue::DOUBLE - prev_gross_revenue::DOUBLE) / prev_gross_revenue::DOUBLE * 100 END AS gross_revenue_change_pct,
    cur_room_revenue, prev_room_revenue,
    CASE WHEN prev_room_revenue <> 0 THEN (cur_room_revenue::DOUBLE - prev_room_revenue::DOUBLE) / prev_room_revenue::DOUBLE * 100 END AS room_revenue_change_pct,
    cur_room_nights, prev_room_nights, cur_room_nights - prev_room_nights AS room_nights_change,
    cur_adr, prev_adr,
    CASE WHEN prev_adr <> 0 THEN (cur_adr - prev_adr) / prev_adr * 100 END AS adr_change_pct
FROM adr
