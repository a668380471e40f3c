, sums AS (
    SELECT property_id, grain, account, country,
        coalesce(sum(room_revenue) FILTER (period = 'current'), 0)::DECIMAL(28,2) AS cur_room_revenue,
        coalesce(sum(room_revenue) FILTER (period = 'previous'), 0)::DECIMAL(28,2) AS prev_room_revenue,
        coalesce(sum(room_nights) FILTER (period = 'current'), 0)::BIGINT AS cur_room_nights,
        coalesce(sum(room_nights) FILTER (period = 'previous'), 0)::BIGINT AS prev_room_nights
    FROM tagged GROUP BY ALL
),
-- Whole cents: twice the amount plus the divisor, cut off by twice the divisor, rounds halves up.
volume AS (
    SELECT *, (cur_room_nights - prev_room_nights)::HUGEINT * (prev_room_revenue * 100)::HUGEINT AS amount FROM sums
),
split AS (
    SELECT *, CASE WHEN cur_room_nights > 0 AND prev_room_nights > 0
        THEN (sign(amount) * ((2 * abs(amount) + prev_room_nights) // (2 * prev_room_nights)))::DECIMAL(30,0) / 100
        ELSE cur_room_revenue - prev_room_revenue END::DECIMAL(28,2) AS volume_effect
    FROM volume
)
SELECT property_id, grain, account, country, cur_room_revenue, prev_room_revenue, cur_room_nights, prev_room_nights,
       volume_effect, (cur_room_revenue - prev_room_revenue - volume_effect)::DECIMAL(28,2) AS rate_effect
FROM split
