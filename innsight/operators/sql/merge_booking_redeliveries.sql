, counted AS (
    SELECT arg_max(file_id, (received_at, file_id)) AS file_id
    FROM audited WHERE reason IS NULL AND kind = 'production'
    GROUP BY property_id, file_name
)
SELECT b.* FROM bookings b WHERE b.file_id IN (SELECT file_id FROM counted)
