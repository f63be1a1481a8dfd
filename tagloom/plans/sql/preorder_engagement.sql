-- Profile completeness (H, M, L) on the web accounts of each pre-order holder.
WITH holder_phones AS (
    SELECT DISTINCT phone FROM ({preorder_net_units}) n WHERE net > 0
),
holders AS (
    SELECT p.person_id, ph.phone_key
    FROM people p JOIN phones ph ON ph.pii_token = p.pii_token
    WHERE ph.phone IN (SELECT phone FROM holder_phones)
)
SELECT person_id, CASE n WHEN 3 THEN 'H' WHEN 0 THEN 'L' ELSE 'M' END AS engagement
FROM (
    SELECT h.person_id,
           coalesce(max(CAST(w.messenger_id IS NOT NULL AND w.messenger_id <> '' AS INTEGER)
                        + CAST(w.birthday IS NOT NULL AS INTEGER)
                        + CAST(w.city IS NOT NULL AND w.city <> '' AS INTEGER)), 0) AS n
    FROM holders h LEFT JOIN web_accounts w ON w.phone_key = h.phone_key
    GROUP BY h.person_id
) x
