SELECT 'booking_lines' AS source, file_id, line_no, count(*)::BIGINT AS copies FROM booking_lines GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'otb_lines', file_id, line_no, count(*)::BIGINT FROM otb_lines GROUP BY ALL HAVING count(*) > 1
