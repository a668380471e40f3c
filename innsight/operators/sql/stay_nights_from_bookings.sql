, nights AS (
    SELECT property_id, CAST(arrival_on + CAST(k AS INTEGER) AS DATE) AS stay_date, rooms, room_revenue::DOUBLE / los AS nightly
    FROM bookings, range(0, los) r(k) WHERE arrival_on IS NOT NULL AND los >= 1
)
SELECT property_id, stay_date, count(*)::BIGINT AS bookings, sum(rooms)::BIGINT AS rooms, sum(nightly) AS room_revenue
FROM nights GROUP BY ALL
