-- Spend amount m and count f per phone key over 90 and 365 days, for keys with a transaction in the year.
WITH veh AS (
    SELECT DISTINCT plate, phone_key FROM vehicles WHERE plate IS NOT NULL AND phone_key IS NOT NULL
),
w AS (SELECT * FROM (VALUES ('90d', 90), ('365d', 365)) AS w(h, days)),
sales AS (
    SELECT v.phone_key, o.amount, CAST(date '2026-06-30' - o.event_date AS INTEGER) AS age
    FROM car_orders o JOIN veh v ON v.plate = o.plate
    WHERE o.status IN ('ordered', 'settled', 'allocated', 'registered', 'approved', 'delivered')
      AND date '2026-06-30' - o.event_date BETWEEN 0 AND 365
),
svc AS (
    SELECT v.phone_key, l.amount, CAST(date '2026-06-30' - l.event_date AS INTEGER) AS age,
           struct_pack(d := l.dealer, e := l.dept, p := l.plate, n := substr(l.order_no, 1, 10)) AS visit
    FROM (SELECT DISTINCT * FROM workshop_lines
          WHERE status = 'settled' AND date '2026-06-30' - event_date BETWEEN 0 AND 365) l
    JOIN veh v ON v.plate = l.plate
),
agg AS (
    SELECT phone_key, h, sum(m) AS m, sum(f) AS f
    FROM (
        SELECT s.phone_key, w.h, coalesce(sum(s.amount), 0) AS m, count(*) AS f
        FROM sales s JOIN w ON s.age <= w.days GROUP BY s.phone_key, w.h
        UNION ALL
        SELECT s.phone_key, w.h, coalesce(sum(s.amount), 0), count(DISTINCT s.visit)
        FROM svc s JOIN w ON s.age <= w.days GROUP BY s.phone_key, w.h
    ) x
    GROUP BY phone_key, h
),
active AS (SELECT DISTINCT phone_key FROM agg WHERE h = '365d'),
filled AS (
    SELECT k.phone_key, w.h, coalesce(a.m, 0) AS m, coalesce(a.f, 0) AS f
    FROM active k CROSS JOIN w LEFT JOIN agg a ON a.phone_key = k.phone_key AND a.h = w.h
)
SELECT phone_key, h, m, f FROM filled
