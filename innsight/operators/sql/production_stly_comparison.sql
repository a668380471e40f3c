, windows AS (
    SELECT property_id, grain, 'current' AS period, start_on AS s, end_on AS e FROM bounds WHERE period = 'current'
    UNION ALL
    SELECT property_id, grain, 'last_year', start_on - 364, end_on - 364 FROM bounds WHERE period = 'current'
),
w AS (
    SELECT b.*, x.grain AS g, x.period AS p FROM bookings b
    JOIN windows x ON x.property_id = b.property_id AND b.booked_on BETWEEN x.s AND x.e
),
seg AS (
    SELECT property_id, g AS grain, market_segment AS segment, p, room_revenue, room_nights FROM w
    UNION ALL SELECT property_id, g, 'all', p, room_revenue, room_nights FROM w
),
sums AS (
    SELECT property_id, grain, segment,
           sum(room_revenue) FILTER (WHERE p = 'current') AS cr, sum(room_revenue) FILTER (WHERE p = 'last_year') AS lr,
           sum(room_nights) FILTER (WHERE p = 'current') AS cn, sum(room_nights) FILTER (WHERE p = 'last_year') AS ln
    FROM seg GROUP BY ALL
),
spine AS (SELECT DISTINCT property_id, grain, s.segment FROM bounds, (VALUES ('FIT'), ('Group'), ('all')) s(segment)),
x AS (
    SELECT sp.property_id, sp.grain, sp.segment,
           coalesce(cr, 0)::DECIMAL(28,2) AS cur_room_revenue, coalesce(lr, 0)::DECIMAL(28,2) AS stly_room_revenue,
           coalesce(cn, 0)::BIGINT AS cur_room_nights, coalesce(ln, 0)::BIGINT AS stly_room_nights
    FROM spine sp LEFT JOIN sums USING (property_id, grain, segment)
),
y AS (
    SELECT *, CASE WHEN cur_room_nights > 0 THEN cur_room_revenue::DOUBLE / cur_room_nights ELSE 0 END AS cur_adr,
              CASE WHEN stly_room_nights > 0 THEN stly_room_revenue::DOUBLE / stly_room_nights ELSE 0 END AS stly_adr
    FROM x
)
SELECT property_id, grain, segment, cur_room_revenue, stly_room_revenue,
       CASE WHEN stly_room_revenue <> 0 THEN (cur_room_revenue::DOUBLE - stly_room_revenue::DOUBLE) / stly_room_revenue::DOUBLE * 100 END AS room_revenue_change_pct,
       cur_room_nights, stly_room_nights, cur_room_nights - stly_room_nights AS room_nights_change, cur_adr, stly_adr,
       CASE WHEN stly_adr <> 0 THEN (cur_adr - stly_adr) / stly_adr * 100 END AS adr_change_pct
FROM y
