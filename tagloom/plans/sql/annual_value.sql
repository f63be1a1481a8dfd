-- Yearly spend m and frequency f per person with a phone key (as of 2026-06-30).
WITH keys AS (
    SELECT p.person_id, ph.phone_key
    FROM people p JOIN phones ph ON ph.pii_token = p.pii_token
    WHERE ph.phone_key IS NOT NULL
),
veh AS (
    SELECT DISTINCT plate, phone_key FROM vehicles WHERE plate IS NOT NULL AND phone_key IS NOT NULL
),
sales AS (
    SELECT v.phone_key, coalesce(sum(o.amount), 0) AS m, count(*) AS f
    FROM car_orders o JOIN veh v ON v.plate = o.plate
    WHERE o.status IN ('ordered', 'settled', 'allocated', 'registered', 'approved', 'delivered')
      AND date '2026-06-30' - o.event_date BETWEEN 0 AND 365
    GROUP BY v.phone_key
),
lines AS (
    SELECT DISTINCT * FROM workshop_lines
    WHERE status = 'settled' AND date '2026-06-30' - event_date BETWEEN 0 AND 365
),
svc AS (
    SELECT v.phone_key, coalesce(sum(l.amount), 0) AS m,
           count(DISTINCT struct_pack(d := l.dealer, e := l.dept, p := l.plate, n := substr(l.order_no, 1, 10))) AS f
    FROM lines l JOIN veh v ON v.plate = l.plate
    GROUP BY v.phone_key
)
SELECT k.person_id, k.phone_key,
       CAST(coalesce(s.m, 0) + coalesce(w.m, 0) AS BIGINT) AS m,
       CAST(coalesce(s.f, 0) + coalesce(w.f, 0) AS BIGINT) AS f
FROM keys k
LEFT JOIN sales s ON s.phone_key = k.phone_key
LEFT JOIN svc w ON w.phone_key = k.phone_key
