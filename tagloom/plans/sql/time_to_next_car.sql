-- Share of owners with another car after each month, by the model they had (Kaplan-Meier over months of 30 days).
WITH deliveries AS (
    SELECT phone_key, delivered_on, model_code FROM vehicles
    WHERE phone_key IS NOT NULL AND delivered_on <= date '2026-06-30'
),
days AS (
    SELECT *, lead(delivered_on) OVER (PARTITION BY phone_key ORDER BY delivered_on) AS next
    FROM (SELECT DISTINCT phone_key, delivered_on FROM deliveries) d
),
models AS (SELECT DISTINCT model_code, model FROM car_models),
waits AS (
    SELECT m.model, (coalesce(d.next, date '2026-06-30') - d.delivered_on) // 30 AS month, d.next IS NOT NULL AS ended
    FROM deliveries v JOIN days d USING (phone_key, delivered_on) JOIN models m ON m.model_code = v.model_code
),
months AS (
    SELECT model, unnest(range(CAST(max(month) + 1 AS BIGINT))) AS month FROM waits GROUP BY model
),
counts AS (
    SELECT s.model, s.month, count(*) AS waiting, count(*) FILTER (w.month = s.month AND w.ended) AS bought
    FROM months s JOIN waits w ON w.model = s.model AND w.month >= s.month
    GROUP BY s.model, s.month
)
SELECT model, CAST(month AS INTEGER) AS month, waiting, bought,
       1 - product(1 - bought / waiting) OVER (PARTITION BY model ORDER BY month) AS share
FROM counts
