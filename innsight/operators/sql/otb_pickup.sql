, snap AS (
    SELECT property_id, file_id, exported_at, stay_date, total_rooms, total_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY file_id, stay_date ORDER BY line_no) AS rn
          FROM otb_parsed WHERE stay_date IS NOT NULL) WHERE rn = 1
),
files AS (
    SELECT property_id, file_id, exported_at,
           lag(file_id) OVER (PARTITION BY property_id ORDER BY exported_at, file_id) AS prev_file_id,
           lag(exported_at) OVER (PARTITION BY property_id ORDER BY exported_at, file_id) AS prev_exported_at
    FROM audited WHERE reason IS NULL AND kind = 'otb'
)
SELECT f.property_id, f.file_id, f.prev_file_id, c.stay_date,
       CAST(CAST(f.exported_at AS DATE) - CAST(f.prev_exported_at AS DATE) AS INTEGER) AS days_between,
       c.total_rooms AS rooms, p.total_rooms AS prev_rooms, c.total_rooms - p.total_rooms AS pickup_rooms,
       c.total_revenue AS revenue, p.total_revenue AS prev_revenue,
       (c.total_revenue - p.total_revenue)::DECIMAL(18,2) AS pickup_revenue
FROM files f JOIN snap c ON c.file_id = f.file_id JOIN snap p ON p.file_id = f.prev_file_id AND p.stay_date = c.stay_date
WHERE f.prev_file_id IS NOT NULL
