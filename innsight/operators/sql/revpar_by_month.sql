, m AS (
    SELECT o.property_id, CAST(year(o.stay_date) AS INTEGER) AS year, CAST(month(o.stay_date) AS INTEGER) AS month,
           sum(o.total_revenue)::DECIMAL(28,2) AS revenue, sum(o.total_rooms)::BIGINT AS room_nights
    FROM otb o GROUP BY ALL
),
x AS (
    SELECT m.*, CAST(h.capacity * day(last_day(make_date(m.year, m.month, 1))) AS BIGINT) AS available
    FROM m JOIN hotels h ON h.property_id = m.property_id
)
SELECT property_id, year, month, revenue, room_nights, available,
       CASE WHEN available <> 0 THEN room_nights::DOUBLE / available * 100 END AS occ_pct,
       CASE WHEN room_nights <> 0 THEN revenue::DOUBLE / room_nights END AS adr,
       CASE WHEN available <> 0 THEN revenue::DOUBLE / available END AS revpar
FROM x
