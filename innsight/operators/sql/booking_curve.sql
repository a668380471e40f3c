, cp AS (SELECT * FROM (VALUES (0), (7), (14), (30), (60), (90), (180)) t(days_before)),
m AS (SELECT DISTINCT property_id, CAST(year(arrival_on) AS INTEGER) AS year, CAST(month(arrival_on) AS INTEGER) AS month FROM bookings WHERE arrival_on IS NOT NULL),
c AS (
    SELECT m.property_id, m.year, m.month, cp.days_before,
        (SELECT count(*) FROM bookings b WHERE b.property_id = m.property_id AND b.arrival_on IS NOT NULL
            AND year(b.arrival_on) = m.year AND month(b.arrival_on) = m.month AND b.lead_time >= cp.days_before)::BIGINT AS bookings,
        coalesce((SELECT sum(room_nights) FROM bookings b WHERE b.property_id = m.property_id AND b.arrival_on IS NOT NULL
            AND year(b.arrival_on) = m.year AND month(b.arrival_on) = m.month AND b.lead_time >= cp.days_before), 0)::BIGINT AS room_nights
    FROM m CROSS JOIN cp
)
SELECT property_id, year, month, CAST(days_before AS INTEGER) AS days_before, bookings, room_nights,
       CASE WHEN first_value(room_nights) OVER (PARTITION BY property_id, year, month ORDER BY days_before) <> 0
            THEN room_nights::DOUBLE / first_value(room_nights) OVER (PARTITION BY property_id, year, month ORDER BY days_before) * 100 END AS pct_of_final
FROM c
