SELECT property_id, grain, count(*)::BIGINT AS fit_bookings, avg(lead_time) AS avg_lead_time, avg(los) AS avg_los
FROM tagged WHERE period = 'current' AND market_segment = 'FIT' GROUP BY ALL
