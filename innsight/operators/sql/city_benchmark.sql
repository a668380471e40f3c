, m AS (
    SELECT o.property_id, CAST(year(o.stay_date) AS INTEGER) AS year, CAST(month(o.stay_date) AS INTEGER) AS month,
           sum(o.total_revenue)::DECIMAL(28,2) AS revenue, sum(o.total_rooms)::BIGINT AS room_nights
    FROM otb o GROUP BY ALL
),
x AS (
    SELECT m.*, CAST(h.capacity * day(last_day(make_date(m.year, m.month, 1))) AS BIGINT) AS available
    FROM m JOIN hotels h ON h.property_id = m.property_id
),
own AS (
    SELECT property_id, year, month, revenue, room_nights, available,
       CASE WHEN available <> 0 THEN room_nights::DOUBLE / available * 100 END AS occ_pct,
       CASE WHEN room_nights <> 0 THEN revenue::DOUBLE / room_nights END AS adr,
       CASE WHEN available <> 0 THEN revenue::DOUBLE / available END AS revpar
FROM x
),
peers AS (
    SELECT a.property_id, a.year, a.month, a.occ_pct, a.adr, a.revpar, count(*) AS peers,
           sum(b.room_nights) / nullif(sum(b.available), 0)::DOUBLE * 100 AS peer_occ_pct,
           sum(b.revenue)::DOUBLE / nullif(sum(b.room_nights), 0) AS peer_adr,
           sum(b.revenue)::DOUBLE / nullif(sum(b.available), 0) AS peer_revpar
    FROM own a JOIN hotels ha ON ha.property_id = a.property_id
    JOIN hotels hb ON hb.city = ha.city AND hb.property_id <> ha.property_id
    JOIN own b ON b.property_id = hb.property_id AND b.year = a.year AND b.month = a.month
    GROUP BY ALL
)
SELECT property_id, year, month, peers, peer_occ_pct, peer_adr, peer_revpar, occ_pct / nullif(peer_occ_pct, 0) * 100 AS occ_index,
       adr / nullif(peer_adr, 0) * 100 AS adr_index, revpar / nullif(peer_revpar, 0) * 100 AS revpar_index
FROM peers
