, counts AS (
    SELECT property_id, grain, country, count(*)::BIGINT AS rows
    FROM tagged WHERE period = 'current' AND market_segment = 'FIT' AND country IS NOT NULL GROUP BY ALL
)
SELECT *, rows::DOUBLE / sum(rows) OVER (PARTITION BY property_id, grain) * 100 AS share_pct FROM counts
