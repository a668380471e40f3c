, banded AS (
    SELECT property_id, market_segment, room_nights,
        CASE WHEN lead_time < 0 THEN 'negative' WHEN lead_time = 0 THEN '0' WHEN lead_time <= 7 THEN '1-7'
             WHEN lead_time <= 30 THEN '8-30' WHEN lead_time <= 90 THEN '31-90' WHEN lead_time <= 180 THEN '91-180'
             ELSE '181+' END AS band
    FROM bookings
),
c AS (SELECT property_id, market_segment, band, count(*)::BIGINT AS rows, sum(room_nights)::BIGINT AS room_nights FROM banded GROUP BY ALL)
SELECT *, rows::DOUBLE / sum(rows) OVER (PARTITION BY property_id, market_segment) * 100 AS share_pct FROM c
