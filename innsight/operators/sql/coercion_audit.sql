, kept AS (SELECT * FROM trimmed WHERE t_status IN ('RR', 'CI', 'RC')),
cells AS (
    SELECT file_id, property_id, 'booked_on' AS column_name, count(*) OVER (PARTITION BY file_id) AS n,
           (t_booked IS NULL OR t_booked = '') AS missing, (NOT (t_booked IS NULL OR t_booked = '') AND (CASE WHEN regexp_matches(t_booked, '^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{4}\.\d{2}\.\d{2}|\d{8})( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(regexp_replace(split_part(t_booked, ' ', 1), '[-/.]', '', 'g'), '%Y%m%d') END) IS NULL) AS failed
    FROM kept
    UNION ALL
    SELECT file_id, property_id, 'arrival_on' AS column_name, count(*) OVER (PARTITION BY file_id) AS n,
           (t_arrival IS NULL OR t_arrival = '') AS missing, (NOT (t_arrival IS NULL OR t_arrival = '') AND (CASE WHEN regexp_matches(t_arrival, '^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{4}\.\d{2}\.\d{2}|\d{8})( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(regexp_replace(split_part(t_arrival, ' ', 1), '[-/.]', '', 'g'), '%Y%m%d') END) IS NULL) AS failed
    FROM kept
    UNION ALL
    SELECT file_id, property_id, 'gross_revenue' AS column_name, count(*) OVER (PARTITION BY file_id) AS n,
           (t_gross IS NULL OR t_gross = '') AS missing, (NOT (t_gross IS NULL OR t_gross = '') AND try_cast(round((CASE WHEN regexp_matches(t_gross, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(t_gross AS DECIMAL(38,20)) END), 2) AS DECIMAL(18,2)) IS NULL) AS failed
    FROM kept
    UNION ALL
    SELECT file_id, property_id, 'room_revenue' AS column_name, count(*) OVER (PARTITION BY file_id) AS n,
           (t_room IS NULL OR t_room = '') AS missing, (NOT (t_room IS NULL OR t_room = '') AND try_cast(round((CASE WHEN regexp_matches(t_room, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(t_room AS DECIMAL(38,20)) END), 2) AS DECIMAL(18,2)) IS NULL) AS failed
    FROM kept
    UNION ALL
    SELECT file_id, property_id, 'los' AS column_name, count(*) OVER (PARTITION BY file_id) AS n,
           (t_los IS NULL OR t_los = '') AS missing, (NOT (t_los IS NULL OR t_los = '') AND (CASE WHEN (CASE WHEN regexp_matches(t_los, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(t_los AS DECIMAL(38,20)) END) = floor((CASE WHEN regexp_matches(t_los, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(t_los AS DECIMAL(38,20)) END)) THEN try_cast((CASE WHEN regexp_matches(t_los, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(t_los AS DECIMAL(38,20)) END) AS INTEGER) END) IS NULL) AS failed
    FROM kept
    UNION ALL
    SELECT file_id, property_id, 'rooms' AS column_name, count(*) OVER (PARTITION BY file_id) AS n,
           (t_rooms IS NULL OR t_rooms = '') AS missing, (NOT (t_rooms IS NULL OR t_rooms = '') AND (CASE WHEN (CASE WHEN regexp_matches(t_rooms, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(t_rooms AS DECIMAL(38,20)) END) = floor((CASE WHEN regexp_matches(t_rooms, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(t_rooms AS DECIMAL(38,20)) END)) THEN try_cast((CASE WHEN regexp_matches(t_rooms, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(t_rooms AS DECIMAL(38,20)) END) AS INTEGER) END) IS NULL) AS failed
    FROM kept
)
SELECT file_id, property_id, column_name, max(n)::BIGINT AS lines, count(*) FILTER (WHERE missing)::BIGINT AS missing,
       count(*) FILTER (WHERE failed)::BIGINT AS failed
FROM cells GROUP BY ALL
