, nights AS (
    SELECT property_id, CAST(arrival_on + CAST(k AS INTEGER) AS DATE) AS stay_date, rooms
    FROM bookings, range(0, los) r(k) WHERE arrival_on IS NOT NULL AND los >= 1
),
booked AS (SELECT property_id, stay_date, sum(rooms)::BIGINT AS booked_rooms FROM nights GROUP BY ALL)
SELECT coalesce(b.property_id, o.property_id) AS property_id, coalesce(b.stay_date, o.stay_date) AS stay_date,
       b.booked_rooms, o.total_rooms AS otb_rooms, b.booked_rooms - o.total_rooms AS difference
FROM booked b FULL OUTER JOIN otb_latest o ON o.property_id = b.property_id AND o.stay_date = b.stay_date
