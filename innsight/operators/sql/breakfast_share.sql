, cur AS (SELECT * FROM tagged WHERE period = 'current'),
scoped AS (
    SELECT property_id, grain, 'all' AS scope, has_breakfast FROM cur
    UNION ALL SELECT property_id, grain, market_segment, has_breakfast FROM cur
),
counts AS (
    SELECT property_id, grain, scope, count(*) AS bookings, count(*) FILTER (WHERE has_breakfast) AS with_breakfast
    FROM scoped GROUP BY ALL
),
spine AS (
    SELECT DISTINCT property_id, grain, s.scope FROM bounds, (VALUES ('all'), ('FIT'), ('Group')) s(scope)
)
SELECT s.property_id, s.grain, s.scope, coalesce(c.bookings, 0)::BIGINT AS bookings,
       coalesce(c.with_breakfast, 0)::BIGINT AS with_breakfast,
       CASE WHEN coalesce(c.bookings, 0) > 0 THEN c.with_breakfast::DOUBLE / c.bookings * 100 ELSE 0 END AS share_pct
FROM spine s LEFT JOIN counts c USING (property_id, grain, scope)
