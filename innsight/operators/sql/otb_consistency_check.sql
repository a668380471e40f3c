, f AS (
    SELECT o.property_id, o.stay_date, o.total_rooms, o.fit_rooms, o.group_rooms, h.capacity,
           coalesce(o.total_rooms > h.capacity, false) AS over_capacity,
           o.fit_rooms + o.group_rooms > o.total_rooms AS segments_exceed_total
    FROM otb o LEFT JOIN hotels h ON h.property_id = o.property_id
)
SELECT * FROM f WHERE over_capacity OR segments_exceed_total
