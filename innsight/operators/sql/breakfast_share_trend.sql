, months AS (
    SELECT DISTINCT property_id, CAST(year(booked_on) AS INTEGER) AS year, CAST(month(booked_on) AS INTEGER) AS month
    FROM bookings WHERE booked_on IS NOT NULL
),
scoped AS (
    SELECT property_id, CAST(year(booked_on) AS INTEGER) AS year, CAST(month(booked_on) AS INTEGER) AS month, 'all' AS scope, has_breakfast
    FROM bookings WHERE booked_on IS NOT NULL
    UNION ALL
    SELECT property_id, CAST(year(booked_on) AS INTEGER), CAST(month(booked_on) AS INTEGER), market_segment, has_breakfast
    FROM bookings WHERE booked_on IS NOT NULL
),
counts AS (
    SELECT property_id, year, month, scope, count(*) AS n, count(*) FILTER (WHERE has_breakfast) AS bf FROM scoped GROUP BY ALL
)
SELECT m.property_id, m.year, m.month, s.scope, coalesce(c.n, 0)::BIGINT AS bookings, coalesce(c.bf, 0)::BIGINT AS with_breakfast,
       CASE WHEN coalesce(c.n, 0) > 0 THEN c.bf::DOUBLE / c.n * 100 ELSE 0 END AS share_pct
FROM months m CROSS JOIN (VALUES ('all'), ('FIT'), ('Group')) s(scope)
LEFT JOIN counts c ON c.property_id = m.property_id AND c.year = m.year AND c.month = m.month AND c.scope = s.scope
