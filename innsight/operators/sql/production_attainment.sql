, cur AS (
    SELECT property_id, sum(gross_revenue) AS g, sum(room_revenue) AS r, sum(room_nights) AS n
    FROM tagged WHERE grain = 'monthly' AND period = 'current' GROUP BY ALL
),
x AS (
    SELECT a.property_id, CAST(month(a.as_of) AS INTEGER) AS month,
           coalesce(c.g, 0)::DECIMAL(28,2) AS gross_revenue, coalesce(c.n, 0)::BIGINT AS room_nights,
           CASE WHEN coalesce(c.n, 0) > 0 THEN c.r::DOUBLE / c.n ELSE 0 END AS adr,
           CASE WHEN h.capacity * 30 <> 0 THEN coalesce(c.n, 0)::DOUBLE / (h.capacity * 30) * 100 END AS occ_pct,
           b.revenue AS t_rev, b.room_nights AS t_rn, b.adr AS t_adr, b.occ_pct AS t_occ
    FROM anchors a LEFT JOIN cur c ON c.property_id = a.property_id
    LEFT JOIN budget b ON b.property_id = a.property_id AND b.month = month(a.as_of)
    LEFT JOIN hotels h ON h.property_id = a.property_id
)
SELECT property_id, month, gross_revenue, room_nights, adr, occ_pct,
       CASE WHEN t_rev <> 0 THEN gross_revenue::DOUBLE / t_rev::DOUBLE * 100 END AS revenue_pct,
       CASE WHEN t_rn <> 0 THEN room_nights::DOUBLE / t_rn * 100 END AS rn_pct,
       CASE WHEN t_adr <> 0 THEN adr / t_adr::DOUBLE * 100 END AS adr_pct,
       CASE WHEN t_occ <> 0 THEN occ_pct / t_occ * 100 END AS occ_attain_pct
FROM x
