, pieces AS (
    SELECT file_id, unnest(generate_series(1, len(string_split(header_line, ',')))) AS position,
           unnest(string_split(header_line, ',')) AS raw_header
    FROM export_files WHERE kind = 'production' AND header_line IS NOT NULL
),
t AS (
    SELECT *, regexp_replace(raw_header, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS trimmed
    FROM pieces
)
SELECT file_id, CAST(position AS INTEGER) AS position, raw_header,
    CASE trimmed
        WHEN '고객명' THEN 'guest_name' WHEN '상태' THEN 'status' WHEN '예약일자' THEN 'booked_on'
        WHEN '입실일자' THEN 'arrival_on' WHEN '퇴실일자' THEN 'departure_on' WHEN '객실수' THEN 'rooms'
        WHEN '박수' THEN 'los' WHEN '총금액' THEN 'gross_revenue' WHEN '객실료' THEN 'room_revenue'
        WHEN '시장' THEN 'market' WHEN '거래처' THEN 'account' WHEN '국적' THEN 'country'
        WHEN '객실타입' THEN 'room_type' WHEN '서비스코드' THEN 'service_code' WHEN '요금타입' THEN 'rate_type'
        WHEN '패키지' THEN 'package' ELSE trimmed END AS column_name
FROM t
