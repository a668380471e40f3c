, sums AS (
    SELECT property_id, grain, market_segment,
           coalesce(sum(gross_revenue) FILTER (WHERE period = 'current'), 0) AS cg,
           coalesce(sum(gross_revenue) FILTER (WHERE period = 'previous'), 0) AS pg,
           coalesce(sum(room_revenue) FILTER (WHERE period = 'current'), 0) AS cr,
           coalesce(sum(room_revenue) FILTER (WHERE period = 'previous'), 0) AS pr,
           coalesce(sum(room_nights) FILTER (WHERE period = 'current'), 0) AS cn,
           coalesce(sum(room_nights) FILTER (WHERE period = 'previous'), 0) AS pn
    FROM tagged GROUP BY ALL
),
grains AS (SELECT DISTINCT grain FROM bounds),
scoped AS (
    SELECT grain, market_segment AS segment, cg, pg, cr, pr, cn, pn FROM sums
    UNION ALL SELECT grain, 'all', cg, pg, cr, pr, cn, pn FROM sums
),
spine AS (SELECT g.grain, s.segment FROM grains g, (VALUES ('FIT'), ('Group'), ('all')) s(segment)),
pooled AS (
    SELECT sp.grain, sp.segment,
           coalesce(sum(x.cg), 0)::DECIMAL(28,2) AS cur_gross_revenue, coalesce(sum(x.pg), 0)::DECIMAL(28,2) AS prev_gross_revenue,
           coalesce(sum(x.cr), 0)::DECIMAL(28,2) AS cur_room_revenue, coalesce(sum(x.pr), 0)::DECIMAL(28,2) AS prev_room_revenue,
           coalesce(sum(x.cn), 0)::BIGINT AS cur_room_nights, coalesce(sum(x.pn), 0)::BIGINT AS prev_room_nights
    FROM spine sp LEFT JOIN scoped x ON x.grain = sp.grain AND x.segment = sp.segment
    GROUP BY ALL
),
adr AS (
    SELECT *, CASE WHEN cur_room_nights > 0 THEN cur_room_revenue::DOUBLE / cur_room_nights ELSE 0 END AS cur_adr,
              CASE WHEN prev_room_nights > 0 THEN prev_room_revenue::DOUBLE / prev_room_nights ELSE 0 END AS prev_adr
    FROM pooled
)
SELECT grain, segment, cur_gross_revenue, prev_gross_revenue, cur_room_revenue, prev_room_revenue,
       CASE WHEN prev_room_revenue <> 0 THEN (cur_room_revenue::DOUBLE - prev_room_revenue::DOUBLE) / prev_room_revenue::DOUBLE * 100 END AS room_revenue_change_pct,
       cur_room_nights, prev_room_nights, cur_room_nights - prev_room_nights AS room_nights_change, cur_adr, prev_adr,
       CASE WHEN prev_adr <> 0 THEN (cur_adr - prev_adr) / prev_adr * 100 END AS adr_change_pct
FROM adr
