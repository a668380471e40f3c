, c AS (SELECT property_id, market_segment, los, count(*)::BIGINT AS rows, sum(room_nights)::BIGINT AS room_nights FROM bookings GROUP BY ALL)
SELECT *, rows::DOUBLE / sum(rows) OVER (PARTITION BY property_id, market_segment) * 100 AS share_pct FROM c
