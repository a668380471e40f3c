, pure AS (
    SELECT * FROM tagged
    WHERE period = 'current' AND market_segment = 'FIT' AND account IS NOT NULL
      AND NOT (contains(upper(account), '마이스') OR contains(upper(account), '그룹') OR contains(upper(account), 'GRP') OR contains(upper(account), 'MICE'))
),
s AS (
    SELECT property_id, grain, account, sum(room_nights)::BIGINT AS room_nights,
           CASE WHEN sum(room_nights) <> 0 THEN sum(room_revenue)::DOUBLE / sum(room_nights) END AS net_adr
    FROM pure GROUP BY ALL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY property_id, grain ORDER BY room_nights DESC, account COLLATE "binary" ASC) AS INTEGER) AS rank FROM s)
SELECT property_id, grain, rank, account, room_nights, net_adr FROM r WHERE rank <= 10
