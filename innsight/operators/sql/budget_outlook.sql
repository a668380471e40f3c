, span AS (
    SELECT a.property_id, CAST(k AS INTEGER) AS "offset",
           CAST(date_trunc('month', a.as_of) + to_months(CAST(k AS INTEGER)) AS DATE) AS first_day
    FROM anchors a, range(0, 4) r(k)
),
m AS (
    SELECT s.property_id, s."offset", s.first_day, CAST(year(s.first_day) AS INTEGER) AS year,
           CAST(month(s.first_day) AS INTEGER) AS month,
           sum(o.total_revenue)::DECIMAL(28,2) AS revenue, sum(o.total_rooms)::BIGINT AS room_nights
    FROM span s JOIN otb o ON o.property_id = s.property_id
        AND year(o.stay_date) = year(s.first_day) AND month(o.stay_date) = month(s.first_day)
    GROUP BY ALL
),
x AS (
    SELECT m.*, b.revenue AS t_rev, b.room_nights AS t_rn, b.adr AS t_adr, b.occ_pct AS t_occ, h.capacity,
           CASE WHEN m.room_nights > 0 THEN m.revenue::DOUBLE / m.room_nights ELSE 0 END AS adr,
           CASE WHEN h.capacity * day(last_day(m.first_day)) <> 0
                THEN m.room_nights::DOUBLE / (h.capacity * day(last_day(m.first_day))) * 100 END AS occ_pct
    FROM m LEFT JOIN budget b ON b.property_id = m.property_id AND b.month = m.month
    LEFT JOIN hotels h ON h.property_id = m.property_id
)
SELECT property_id, "offset", year, month, revenue, room_nights, adr, occ_pct,
       CASE WHEN t_rev <> 0 THEN revenue::DOUBLE / t_rev::DOUBLE * 100 END AS revenue_pct,
       CASE WHEN t_rn <> 0 THEN room_nights::DOUBLE / t_rn * 100 END AS rn_pct,
       CASE WHEN t_adr <> 0 THEN adr / t_adr::DOUBLE * 100 END AS adr_pct,
       CASE WHEN t_occ <> 0 THEN occ_pct / t_occ * 100 END AS occ_attain_pct
FROM x
