, c AS (
    SELECT property_id, CAST(year(booked_on) AS INTEGER) AS year, CAST(month(booked_on) AS INTEGER) AS month, country, count(*)::BIGINT AS rows
    FROM bookings WHERE market_segment = 'FIT' AND booked_on IS NOT NULL AND country IS NOT NULL GROUP BY ALL
)
SELECT *, rows::DOUBLE / sum(rows) OVER (PARTITION BY property_id, year, month) * 100 AS share_pct FROM c
