WITH owners AS (
    SELECT p.person_id, ph.phone_key FROM people p JOIN phones ph ON ph.pii_token = p.pii_token
    WHERE ph.phone_key IS NOT NULL
),
paid AS (
    SELECT phone, project, CAST(trunc(coalesce(sum(amount), 0) / 1000) AS BIGINT) AS ordered
    FROM preorder_sheets WHERE sheet = 'order' AND status = 'paid' AND phone IS NOT NULL GROUP BY ALL
),
cancelled AS (
    SELECT phone, project, sum(CAST(trunc(amount / 1000) AS BIGINT)) AS cancelled
    FROM preorder_sheets WHERE sheet = 'cancel' AND phone IS NOT NULL GROUP BY ALL
),
holder_phones AS (
    SELECT DISTINCT p.phone FROM paid p LEFT JOIN cancelled c USING (phone, project)
    WHERE p.ordered - coalesce(c.cancelled, 0) > 0
),
holders AS (
    SELECT DISTINCT p.person_id, ph.phone_key FROM people p JOIN phones ph ON ph.pii_token = p.pii_token
    WHERE ph.phone IN (SELECT phone FROM holder_phones)
),
hacc AS (SELECT h.person_id, w.uuid, w.messenger_id FROM holders h JOIN web_accounts w ON w.phone_key = h.phone_key),
tok AS (
    SELECT DISTINCT a.person_id, c.token_id, c.claimed_on, c.revealed_on
    FROM (SELECT DISTINCT person_id, uuid FROM hacc WHERE uuid IS NOT NULL) a JOIN collectibles c USING (uuid)
),
cev AS (
    SELECT person_id, 3.0 AS w, claimed_on AS d FROM tok
    UNION ALL SELECT person_id, 2.0, revealed_on FROM tok WHERE revealed_on <> DATE '2023-01-01'
),
listed AS (SELECT activity, CAST(max(weight) AS DOUBLE) AS w, arg_max(held_on, weight) AS held_on FROM activities
           WHERE activity IS NOT NULL AND weight IS NOT NULL GROUP BY activity),
tagged AS (
    SELECT DISTINCT a.person_id, t.tag_id, t.tag_name, l.w, l.held_on
    FROM (SELECT DISTINCT person_id, messenger_id FROM hacc WHERE messenger_id IS NOT NULL) a
    JOIN messenger_tags t USING (messenger_id) JOIN listed l ON l.activity = t.tag_name
),
mult AS (
    SELECT 'c' AS kind, person_id, w, date '2026-06-30' - d AS age FROM cev WHERE d IS NOT NULL
    UNION ALL
    SELECT 'm', person_id, w, date '2026-06-30' - held_on FROM tagged
),
pts AS (
    SELECT kind, person_id,
           w * CASE WHEN age BETWEEN 0 AND 90 THEN 1.5 WHEN age BETWEEN 91 AND 180 THEN 1.0
                    WHEN age > 180 THEN 0.5 END AS p
    FROM mult
),
per AS (
    SELECT person_id, sum(p) FILTER (WHERE kind = 'c') AS cs, sum(p) FILTER (WHERE kind = 'm') AS ms
    FROM pts GROUP BY person_id
)
SELECT h.person_id, CAST(per.cs AS DOUBLE) AS collectible_score, CAST(per.ms AS DOUBLE) AS message_score,
       CAST(CASE WHEN per.cs IS NULL AND per.ms IS NULL THEN NULL
                 ELSE coalesce(per.cs, 0) + coalesce(per.ms, 0) END AS DOUBLE) AS score
FROM (SELECT DISTINCT person_id FROM holders) h LEFT JOIN per USING (person_id)
