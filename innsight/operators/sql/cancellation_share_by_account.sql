, dated AS (
    SELECT property_id, account, t_status AS status,
           CASE WHEN regexp_matches(t_booked, '^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{4}\.\d{2}\.\d{2}|\d{8})( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                THEN try_strptime(regexp_replace(split_part(t_booked, ' ', 1), '[-/.]', '', 'g'), '%Y%m%d')::DATE END AS booked
    FROM trimmed
)
SELECT property_id, account, CAST(year(booked) AS INTEGER) AS year, CAST(month(booked) AS INTEGER) AS month,
       count(*) FILTER (WHERE status IN ('RR', 'CI', 'RC'))::BIGINT AS active,
       count(*) FILTER (WHERE status = '취소')::BIGINT AS cancelled,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('RR', 'CI', 'RC', '취소'))::BIGINT AS other,
       CASE WHEN count(*) FILTER (WHERE status IN ('RR', 'CI', 'RC', '취소')) <> 0
            THEN count(*) FILTER (WHERE status = '취소')::DOUBLE / count(*) FILTER (WHERE status IN ('RR', 'CI', 'RC', '취소')) * 100 END AS cancel_pct
FROM dated WHERE booked IS NOT NULL AND account IS NOT NULL GROUP BY ALL
