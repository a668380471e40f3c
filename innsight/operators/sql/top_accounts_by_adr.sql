, s AS (
    SELECT property_id, grain, account, sum(room_nights)::BIGINT AS room_nights, avg(los) AS avg_los,
           avg(lead_time) AS avg_lead_time,
           CASE WHEN sum(room_nights) <> 0 THEN sum(room_revenue)::DOUBLE / sum(room_nights) END AS net_adr
    FROM tagged WHERE period = 'current' AND market_segment = 'FIT' AND NOT coalesce(contains(upper(account), '마이스') OR contains(upper(account), '그룹') OR contains(upper(account), 'GRP') OR contains(upper(account), 'MICE'), false) AND account IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY property_id, grain ORDER BY net_adr DESC NULLS LAST, account COLLATE "binary" ASC) AS INTEGER) AS rank FROM s)
SELECT property_id, grain, rank, account, net_adr, room_nights FROM r WHERE rank <= 10
