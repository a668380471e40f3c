SELECT property_id, grain, file_id, line_no, account, country, room_nights, room_revenue, los, lead_time
FROM tagged WHERE period = 'current' AND market_segment = 'FIT' AND NOT coalesce(contains(upper(account), '마이스') OR contains(upper(account), '그룹') OR contains(upper(account), 'GRP') OR contains(upper(account), 'MICE'), false)
