, files AS (
    SELECT property_id, file_id, a.exported_at, a.received_at,
           try_cast(nullif(regexp_extract(title_line2, '조회기간: (\S+) ~ (\S+)', 1), '') AS DATE) AS s,
           try_cast(nullif(regexp_extract(title_line2, '조회기간: (\S+) ~ (\S+)', 2), '') AS DATE) AS e
    FROM audited a JOIN export_files USING (file_id, property_id, kind) WHERE reason IS NULL AND kind = 'production'
)
SELECT DISTINCT ON (b.file_id, b.line_no) b.file_id, b.line_no, b.property_id, b.status, b.booked_on, b.arrival_on,
       b.departure_on, b.rooms, b.los, b.gross_revenue, b.room_revenue, b.market, b.account, b.country, b.room_type,
       b.service_code, b.rate_type, b.package, b.room_nights, b.lead_time, b.has_breakfast, b.market_segment,
       b.is_global_ota
FROM bookings b JOIN files f ON f.file_id = b.file_id AND b.booked_on BETWEEN f.s AND f.e
WHERE NOT EXISTS (
    SELECT 1 FROM files n WHERE n.property_id = f.property_id AND b.booked_on BETWEEN n.s AND n.e
    AND (n.exported_at, n.received_at, n.file_id) > (f.exported_at, f.received_at, f.file_id))
