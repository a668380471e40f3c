-- Enriched bookings and reporting periods, stated in DuckDB SQL.
-- Views expected: export_files, booking_lines.  The white-space class is the
-- Unicode White_Space set; it is spelled out wherever a cell is trimmed.
WITH audit AS (
    SELECT
        file_id, property_id, kind,
        lower(file_name) LIKE '%.csv' AS is_text,
        list_transform(string_split(header_line, ','),
            lambda x: regexp_replace(x, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS pieces,
        byte_size, header_line, encoding, n_columns, exported_at, received_at, file_name
    FROM export_files
),
audited AS (
    SELECT *,
        CASE
            WHEN byte_size = 0 OR header_line IS NULL THEN 'empty'
            WHEN is_text AND NOT coalesce(encoding = 'utf-8', false) THEN 'encoding'
            WHEN kind = 'otb' AND n_columns < 19 THEN 'too_few_columns'
            WHEN kind = 'production' AND NOT list_has_all(pieces,
                ['상태', '예약일자', '입실일자', '총금액', '객실료', '박수', '객실수', '시장', '거래처', '국적'])
                THEN 'missing_column'
        END AS reason,
        coalesce(list_contains(pieces, '고객명'), false) AS has_guest_name
    FROM audit
),
raw_lines AS (
    SELECT l.*, a.property_id, a.has_guest_name
    FROM booking_lines l JOIN audited a ON l.file_id = a.file_id
    WHERE a.reason IS NULL AND a.kind = 'production'
),
trimmed AS (
    SELECT *,
        regexp_replace(status, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_status,
        regexp_replace(booked_on, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_booked,
        regexp_replace(arrival_on, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_arrival,
        regexp_replace(rooms, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_rooms,
        regexp_replace(los, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_los,
        regexp_replace(gross_revenue, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_gross,
        regexp_replace(room_revenue, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_room
    FROM raw_lines
    WHERE (NOT has_guest_name OR (guest_name IS NOT NULL AND NOT contains(guest_name, '합계')))
),
parsed AS (
    SELECT
        file_id, line_no, property_id, t_status AS status,
        CASE WHEN regexp_matches(t_booked, '^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{4}\.\d{2}\.\d{2}|\d{8})( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
             THEN try_strptime(regexp_replace(split_part(t_booked, ' ', 1), '[-/.]', '', 'g'), '%Y%m%d')::DATE END AS booked_on,
        CASE WHEN regexp_matches(t_arrival, '^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{4}\.\d{2}\.\d{2}|\d{8})( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
             THEN try_strptime(regexp_replace(split_part(t_arrival, ' ', 1), '[-/.]', '', 'g'), '%Y%m%d')::DATE END AS arrival_on,
        departure_on,
        CASE WHEN regexp_matches(t_rooms, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(t_rooms AS DECIMAL(38,20)) END AS d_rooms,
        CASE WHEN regexp_matches(t_los, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(t_los AS DECIMAL(38,20)) END AS d_los,
        CASE WHEN regexp_matches(t_gross, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(round(try_cast(t_gross AS DECIMAL(38,20)), 2) AS DECIMAL(18,2)) END AS d_gross,
        CASE WHEN regexp_matches(t_room, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(round(try_cast(t_room AS DECIMAL(38,20)), 2) AS DECIMAL(18,2)) END AS d_room,
        market, account, country, room_type, service_code, rate_type, package
    FROM trimmed
    WHERE t_status IN ('RR', 'CI', 'RC')
),
clean AS (
    SELECT
        file_id, line_no, property_id, status, booked_on, arrival_on, departure_on,
        coalesce(CASE WHEN d_rooms = floor(d_rooms) THEN try_cast(d_rooms AS INTEGER) END, 1) AS rooms,
        coalesce(CASE WHEN d_los = floor(d_los) THEN try_cast(d_los AS INTEGER) END, 0) AS los,
        coalesce(d_gross, 0)::DECIMAL(18,2) AS gross_revenue,
        coalesce(d_room, 0)::DECIMAL(18,2) AS room_revenue,
        market, account, country, room_type, service_code, rate_type, package
    FROM parsed
),
bookings AS (
    SELECT *,
        CAST(rooms AS BIGINT) * CAST(los AS BIGINT) AS room_nights,
        coalesce(CAST(arrival_on - booked_on AS INTEGER), 0) AS lead_time,
        (upper(concat_ws(' ', coalesce(service_code, ''), coalesce(rate_type, ''), coalesce(package, ''))) LIKE '%BF%'
            OR upper(concat_ws(' ', coalesce(service_code, ''), coalesce(rate_type, ''), coalesce(package, ''))) LIKE '%조식%'
            OR upper(concat_ws(' ', coalesce(service_code, ''), coalesce(rate_type, ''), coalesce(package, ''))) LIKE '%BB%'
            OR contains(upper(concat_ws(' ', coalesce(service_code, ''), coalesce(rate_type, ''), coalesce(package, ''))), 'B.F')) AS has_breakfast,
        CASE WHEN contains(upper(market), 'GRP') OR contains(upper(market), 'GROUP') OR contains(upper(market), 'DOS')
                  OR contains(upper(market), 'MICE') THEN 'Group' ELSE 'FIT' END AS market_segment,
        coalesce(contains(upper(account), 'AGODA') OR contains(upper(account), 'EXPEDIA') OR contains(upper(account), 'BOOKING')
                 OR contains(upper(account), 'TRIP') OR contains(account, '아고다') OR contains(account, '부킹닷컴')
                 OR contains(account, '익스피디아') OR contains(account, '트립닷컴'), false) AS is_global_ota
    FROM clean
),
anchors AS (
    SELECT property_id, max(booked_on) AS as_of FROM bookings WHERE booked_on IS NOT NULL GROUP BY property_id
),
bounds AS (
    SELECT property_id, 'daily' AS grain, 'current' AS period, as_of AS start_on, as_of AS end_on FROM anchors
    UNION ALL SELECT property_id, 'daily', 'previous', as_of - 1, as_of - 1 FROM anchors
    UNION ALL SELECT property_id, 'weekly', 'current', CAST(date_trunc('week', as_of) AS DATE), as_of FROM anchors
    UNION ALL SELECT property_id, 'weekly', 'previous', CAST(date_trunc('week', as_of) AS DATE) - 7, CAST(date_trunc('week', as_of) AS DATE) - 1 FROM anchors
    UNION ALL SELECT property_id, 'monthly', 'current', CAST(date_trunc('month', as_of) AS DATE), as_of FROM anchors
    UNION ALL SELECT property_id, 'monthly', 'previous', CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE), CAST(date_trunc('month', as_of) AS DATE) - 1 FROM anchors
),
tagged AS (
    SELECT b.*, p.grain, p.period
    FROM bookings b JOIN bounds p ON b.property_id = p.property_id AND b.booked_on BETWEEN p.start_on AND p.end_on
),
otb_parsed AS (
    SELECT a.property_id, a.received_at, a.exported_at, l.file_id, l.line_no,
        CASE WHEN regexp_matches(regexp_replace(l.c01, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{4}\.\d{2}\.\d{2}|\d{8})( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
             THEN try_strptime(regexp_replace(split_part(regexp_replace(l.c01, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ', 1), '[-/.]', '', 'g'), '%Y%m%d')::DATE END AS stay_date,
        l.c02 AS weekday_label,
        coalesce(CASE WHEN CASE WHEN regexp_matches(regexp_replace(l.c03, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(l.c03, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,20)) END = floor(CASE WHEN regexp_matches(regexp_replace(l.c03, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(l.c03, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,20)) END) THEN try_cast(CASE WHEN regexp_matches(regexp_replace(l.c03, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(l.c03, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,20)) END AS BIGINT) END, 0) AS fit_rooms,
        coalesce(CASE WHEN CASE WHEN regexp_matches(regexp_replace(l.c08, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(l.c08, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,20)) END = floor(CASE WHEN regexp_matches(regexp_replace(l.c08, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(l.c08, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,20)) END) THEN try_cast(CASE WHEN regexp_matches(regexp_replace(l.c08, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(l.c08, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,20)) END AS BIGINT) END, 0) AS group_rooms,
        coalesce(CASE WHEN CASE WHEN regexp_matches(regexp_replace(l.c15, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(l.c15, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,20)) END = floor(CASE WHEN regexp_matches(regexp_replace(l.c15, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(l.c15, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,20)) END) THEN try_cast(CASE WHEN regexp_matches(regexp_replace(l.c15, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(l.c15, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,20)) END AS BIGINT) END, 0) AS total_rooms,
        coalesce(CAST(CASE WHEN regexp_matches(regexp_replace(l.c16, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(l.c16, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,20)) END AS DOUBLE), 0) AS occ_pct,
        coalesce(try_cast(round(CASE WHEN regexp_matches(regexp_replace(l.c17, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(l.c17, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,20)) END, 2) AS DECIMAL(18,2)), 0)::DECIMAL(18,2) AS adr,
        coalesce(try_cast(round(CASE WHEN regexp_matches(regexp_replace(l.c18, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(l.c18, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,20)) END, 2) AS DECIMAL(18,2)), 0)::DECIMAL(18,2) AS revpar,
        coalesce(try_cast(round(CASE WHEN regexp_matches(regexp_replace(l.c19, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(regexp_replace(l.c19, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,20)) END, 2) AS DECIMAL(18,2)), 0)::DECIMAL(18,2) AS total_revenue
    FROM otb_lines l JOIN audited a ON l.file_id = a.file_id
    WHERE a.reason IS NULL AND a.kind = 'otb'
),
otb AS (
    SELECT property_id, stay_date, weekday_label, fit_rooms, group_rooms, total_rooms, occ_pct, adr, revpar,
           total_revenue, file_id, line_no
    FROM (SELECT *, row_number() OVER (PARTITION BY property_id, stay_date ORDER BY received_at, file_id, line_no) AS rn
          FROM otb_parsed WHERE stay_date IS NOT NULL)
    WHERE rn = 1
),
otb_latest AS (
    SELECT property_id, stay_date, weekday_label, fit_rooms, group_rooms, total_rooms, occ_pct, adr, revpar,
           total_revenue, file_id, line_no
    FROM (SELECT *, row_number() OVER (PARTITION BY property_id, stay_date ORDER BY exported_at DESC, file_id DESC, line_no) AS rn
          FROM otb_parsed WHERE stay_date IS NOT NULL)
    WHERE rn = 1
),
budget AS (
    SELECT t.property_id, t.month,
           coalesce(CAST(rev.revenue_100m * 100000000 AS DECIMAL(18,2)), t.revenue)::DECIMAL(18,2) AS revenue,
           coalesce(rn.room_nights, t.room_nights)::BIGINT AS room_nights, t.adr, t.occ_pct
    FROM (SELECT DISTINCT ON (property_id, month) * FROM budget_targets) t
    LEFT JOIN (SELECT property_id, month, arg_max(revenue_100m, edited_at) AS revenue_100m
               FROM budget_edits WHERE revenue_100m IS NOT NULL GROUP BY ALL) rev USING (property_id, month)
    LEFT JOIN (SELECT property_id, month, arg_max(room_nights, edited_at) AS room_nights
               FROM budget_edits WHERE room_nights IS NOT NULL GROUP BY ALL) rn USING (property_id, month)
)
