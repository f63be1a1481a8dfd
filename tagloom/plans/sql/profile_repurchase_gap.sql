-- Mean days between a key's distinct delivery dates; without two dates, the mean of the person's value class,
-- weighted by each contributing owner's number of dates.
WITH dates AS (
    SELECT DISTINCT phone_key, delivered_on AS d FROM vehicles
    WHERE phone_key IS NOT NULL AND delivered_on IS NOT NULL
),
own AS (
    SELECT phone_key, avg(g) AS own_gap, count(*) + 1 AS n
    FROM (SELECT phone_key, d - lag(d) OVER (PARTITION BY phone_key ORDER BY d) AS g FROM dates) x
    WHERE g IS NOT NULL
    GROUP BY phone_key
),
person AS (
    SELECT o.person_id, own.own_gap, own.n, vc.tag_value AS cls
    FROM ({_owners}) o
    LEFT JOIN own USING (phone_key)
    LEFT JOIN ({profile_value_class}) vc USING (person_id)
),
class_gap AS (
    SELECT cls, sum(own_gap * n) / sum(n) AS cg FROM person
    WHERE own_gap IS NOT NULL AND cls IS NOT NULL GROUP BY cls
)
SELECT p.person_id, CAST(coalesce(p.own_gap, c.cg) AS DOUBLE) AS gap_days
FROM person p LEFT JOIN class_gap c USING (cls)
WHERE coalesce(p.own_gap, c.cg) IS NOT NULL
