, files AS (
    SELECT property_id, file_id, a.exported_at, a.received_at,
           try_cast(nullif(regexp_extract(title_line2, '조회기간: (\S+) ~ (\S+)', 1), '') AS DATE) AS s,
           try_cast(nullif(regexp_extract(title_line2, '조회기간: (\S+) ~ (\S+)', 2), '') AS DATE) AS e
    FROM audited a JOIN export_files USING (file_id, property_id, kind) WHERE reason IS NULL AND kind = 'production'
),
owners AS (
    SELECT property_id, k, day, arg_max(file_id, (exported_at, received_at, file_id)) AS file_id
    FROM (SELECT *, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM files WHERE s <= e) d
    CROSS JOIN range(13) r(k)
    WHERE received_at < date_trunc('month', day) + to_months(CAST(k + 1 AS INTEGER))
    GROUP BY ALL
),
sums AS (
    SELECT o.property_id, CAST(year(o.day) AS INTEGER) AS year, CAST(month(o.day) AS INTEGER) AS month, k,
           count(*) AS n, sum(room_nights) AS rn, sum(room_revenue) AS rev
    FROM owners o JOIN (SELECT DISTINCT ON (file_id, line_no) * FROM bookings) b
        ON b.file_id = o.file_id AND b.booked_on = o.day
    GROUP BY ALL
),
spine AS (SELECT property_id, year, month, k FROM (SELECT DISTINCT property_id, year, month FROM sums) CROSS JOIN range(13) r(k)),
filled AS (
    SELECT property_id, year, month, CAST(k AS INTEGER) AS months_later, coalesce(n, 0)::BIGINT AS bookings,
           coalesce(rn, 0)::BIGINT AS room_nights, coalesce(rev, 0)::DECIMAL(28,2) AS room_revenue
    FROM spine LEFT JOIN sums USING (property_id, year, month, k)
)
SELECT *, (room_revenue - lag(room_revenue) OVER (PARTITION BY property_id, year, month ORDER BY months_later))::DECIMAL(28,2)
    AS revenue_change
FROM filled
