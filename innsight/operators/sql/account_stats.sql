, pure AS (
    SELECT * FROM tagged
    WHERE period = 'current' AND market_segment = 'FIT' AND account IS NOT NULL
      AND NOT (contains(upper(account), '마이스') OR contains(upper(account), '그룹') OR contains(upper(account), 'GRP') OR contains(upper(account), 'MICE'))
)
SELECT property_id, grain, account, count(*)::BIGINT AS rows, sum(room_nights)::BIGINT AS room_nights,
       sum(room_revenue)::DECIMAL(28,2) AS room_revenue, avg(los) AS avg_los, avg(lead_time) AS avg_lead_time,
       CASE WHEN sum(room_nights) <> 0 THEN sum(room_revenue)::DOUBLE / sum(room_nights) END AS net_adr
FROM pure GROUP BY ALL
