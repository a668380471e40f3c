SELECT b.property_id, b.file_id, b.line_no, b.booked_on, CAST(f.exported_at AS DATE) AS exported_on,
       CAST(f.received_at AS DATE) AS received_on, CAST(CAST(f.exported_at AS DATE) - b.booked_on AS INTEGER) AS days_late
FROM bookings b JOIN export_files f ON f.file_id = b.file_id
WHERE b.booked_on IS NOT NULL AND CAST(f.exported_at AS DATE) - b.booked_on > 31
