SELECT property_id, CAST(year(booked_on) AS INTEGER) AS year, CAST(month(booked_on) AS INTEGER) AS month,
       sum(room_nights)::BIGINT AS room_nights,
       coalesce(sum(room_nights) FILTER (WHERE is_global_ota), 0)::BIGINT AS ota_room_nights,
       CASE WHEN sum(room_nights) <> 0 THEN coalesce(sum(room_nights) FILTER (WHERE is_global_ota), 0)::DOUBLE / sum(room_nights) * 100 END AS ota_share_pct
FROM bookings WHERE booked_on IS NOT NULL GROUP BY ALL
