, files AS (
    SELECT property_id, try_cast(nullif(regexp_extract(title_line2, '조회기간: (\S+) ~ (\S+)', 1), '') AS DATE) AS s,
           try_cast(nullif(regexp_extract(title_line2, '조회기간: (\S+) ~ (\S+)', 2), '') AS DATE) AS e
    FROM audited JOIN export_files USING (file_id, property_id, kind) WHERE reason IS NULL AND kind = 'production'
),
covered AS (
    SELECT DISTINCT property_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM files WHERE s <= e
),
steps AS (SELECT property_id, day, lead(day) OVER (PARTITION BY property_id ORDER BY day) AS next_day FROM covered)
SELECT property_id, day + 1 AS gap_start, next_day - 1 AS gap_end, CAST(next_day - day - 1 AS INTEGER) AS days
FROM steps WHERE next_day > day + 1
