, m AS (
    SELECT a.property_id, a.as_of, sum(o.total_rooms) AS room_nights
    FROM anchors a JOIN otb o ON o.property_id = a.property_id
        AND year(o.stay_date) = year(a.as_of) AND month(o.stay_date) = month(a.as_of)
    GROUP BY ALL
),
need AS (
    SELECT m.property_id, m.as_of, greatest(0, b.room_nights - m.room_nights) AS rn_gap,
           day(last_day(m.as_of)) - day(m.as_of) AS days_left
    FROM m JOIN budget b ON b.property_id = m.property_id AND b.month = month(m.as_of)
),
days AS (
    SELECT n.property_id, n.rn_gap, CAST(d AS DATE) AS stay_date
    FROM need n, generate_series(n.as_of + 1, last_day(n.as_of), INTERVAL 1 DAY) g(d)
    WHERE n.days_left > 0 AND n.rn_gap > 0
),
free AS (
    SELECT d.property_id, d.stay_date, d.rn_gap,
           coalesce(greatest(0, h.capacity - coalesce(o.total_rooms, 0)), 0)::BIGINT AS free_rooms
    FROM days d LEFT JOIN otb o ON o.property_id = d.property_id AND o.stay_date = d.stay_date
    LEFT JOIN hotels h ON h.property_id = d.property_id
),
ranked AS (
    SELECT *, row_number() OVER w AS k, count(*) OVER (PARTITION BY property_id) AS n,
           coalesce(sum(free_rooms) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below,
           least(rn_gap, sum(free_rooms) OVER (PARTITION BY property_id))::DOUBLE AS target
    FROM free WINDOW w AS (PARTITION BY property_id ORDER BY free_rooms, stay_date)
),
level AS (
    SELECT property_id, arg_min((target - below) / (n - k + 1), k) AS lv
    FROM ranked WHERE below + (n - k + 1) * free_rooms >= target GROUP BY property_id
)
SELECT r.property_id, r.stay_date, r.free_rooms, least(r.free_rooms::DOUBLE, l.lv) AS allocated
FROM ranked r JOIN level l USING (property_id)
