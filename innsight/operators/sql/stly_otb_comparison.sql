, snap AS (
    SELECT property_id, file_id, exported_at, stay_date, total_rooms, total_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY file_id, stay_date ORDER BY line_no) AS rn
          FROM otb_parsed WHERE stay_date IS NOT NULL) WHERE rn = 1
),
files AS (SELECT property_id, file_id, exported_at FROM audited WHERE reason IS NULL AND kind = 'otb'),
match AS (
    SELECT s.file_id,
           (SELECT c.file_id FROM files c WHERE c.property_id = s.property_id
              AND c.exported_at <= s.exported_at - INTERVAL 364 DAY
            ORDER BY c.exported_at DESC, c.file_id DESC LIMIT 1) AS stly_file_id
    FROM files s
)
SELECT c.property_id, c.file_id, m.stly_file_id, c.stay_date, c.total_rooms AS rooms, l.total_rooms AS stly_rooms,
       c.total_rooms - l.total_rooms AS rooms_change, c.total_revenue AS revenue, l.total_revenue AS stly_revenue
FROM snap c JOIN match m ON m.file_id = c.file_id
LEFT JOIN snap l ON l.file_id = m.stly_file_id AND l.stay_date = c.stay_date - 364
