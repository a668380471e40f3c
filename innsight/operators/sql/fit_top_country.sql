, fit AS (SELECT * FROM tagged WHERE period = 'current' AND market_segment = 'FIT'),
counts AS (SELECT property_id, grain, country, count(*) AS n FROM fit WHERE country IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY property_id, grain ORDER BY n DESC, country COLLATE "binary" ASC) AS rk FROM counts
)
SELECT g.property_id, g.grain, r.country AS top_country, coalesce(r.n, 0)::BIGINT AS rows
FROM (SELECT DISTINCT property_id, grain FROM fit) g
LEFT JOIN ranked r ON r.property_id = g.property_id AND r.grain = g.grain AND r.rk = 1
