-- Amounts per horizon: each vehicle's latest amount; per window one per sale and one per vehicle with its
-- summed settled line amounts.
WITH w AS (SELECT * FROM (VALUES ('90d', 90), ('365d', 365)) AS w(h, days)),
lines AS (
    SELECT l.plate, v.phone_key, l.amount, CAST(date '2026-06-30' - l.event_date AS INTEGER) AS age
    FROM (SELECT DISTINCT * FROM workshop_lines
          WHERE status = 'settled' AND date '2026-06-30' - event_date BETWEEN 0 AND 365) l
    JOIN vehicles v ON v.plate = l.plate
),
amounts AS (
    SELECT phone_key, 'latest' AS h, amount FROM ({_spend_latest}) l
    UNION ALL
    SELECT t.phone_key, w.h, t.amount FROM ({_spend_tx}) t JOIN w ON t.age <= w.days WHERE t.type = 'new car'
    UNION ALL
    SELECT l.phone_key, w.h, sum(l.amount) FROM lines l JOIN w ON l.age <= w.days GROUP BY l.plate, l.phone_key, w.h
)
SELECT phone_key, h, amount FROM amounts
