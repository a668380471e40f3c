, cells AS (
    SELECT property_id, arrival_on, room_type, account, sum(room_nights) AS rn, sum(room_revenue) AS rev
    FROM bookings
    WHERE market_segment = 'FIT' AND room_nights > 0 AND account IS NOT NULL AND arrival_on IS NOT NULL
      AND room_type IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT a.property_id, a.account, a.arrival_on, a.room_type, a.rn, a.rev, sum(o.rev)::DOUBLE / sum(o.rn) AS other_rate
    FROM cells a JOIN cells o ON o.property_id = a.property_id AND o.arrival_on = a.arrival_on
        AND o.room_type = a.room_type AND o.account <> a.account
    GROUP BY ALL
),
sums AS (
    SELECT property_id, account, count(*) AS cells, sum(rn)::BIGINT AS room_nights, sum(rev)::DECIMAL(28,2) AS room_revenue,
           sum(rn * other_rate) AS expected_revenue
    FROM pairs GROUP BY ALL
)
SELECT *, CASE WHEN expected_revenue > 0 THEN room_revenue::DOUBLE / expected_revenue * 100 END AS rate_index FROM sums
