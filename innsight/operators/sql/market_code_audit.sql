SELECT market, min(market_segment) AS market_segment, count(DISTINCT property_id)::BIGINT AS hotels,
       count(*)::BIGINT AS rows, sum(room_nights)::BIGINT AS room_nights
FROM bookings GROUP BY market
