-- Time-decayed collectible claims (3) and reveals (2, not on the placeholder date) per holder.
WITH h AS (SELECT DISTINCT person_id, phone_key FROM ({_holders}) x),
acc AS (
    SELECT DISTINCT h.person_id, w.uuid
    FROM h JOIN web_accounts w ON w.phone_key = h.phone_key
    WHERE w.uuid IS NOT NULL
),
tok AS (
    SELECT DISTINCT a.person_id, c.token_id, c.claimed_on, c.revealed_on
    FROM acc a JOIN collectibles c ON c.uuid = a.uuid
),
ev AS (
    SELECT person_id, 3.0 AS w, claimed_on AS d FROM tok
    UNION ALL
    SELECT person_id, 2.0, revealed_on FROM tok WHERE revealed_on <> DATE '2023-01-01'
),
pts AS (
    SELECT person_id,
           w * CASE WHEN age BETWEEN 0 AND 90 THEN 1.5 WHEN age BETWEEN 91 AND 180 THEN 1.0
                    WHEN age > 180 THEN 0.5 END AS p
    FROM (SELECT person_id, w, date '2026-06-30' - d AS age FROM ev WHERE d IS NOT NULL) e
)
SELECT h.person_id, CAST(sum(pts.p) AS DOUBLE) AS score
FROM (SELECT DISTINCT person_id FROM h) h LEFT JOIN pts USING (person_id)
GROUP BY h.person_id
