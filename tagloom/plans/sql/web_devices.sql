WITH owners AS (
    SELECT p.person_id, ph.phone_key FROM people p JOIN phones ph ON ph.pii_token = p.pii_token
    WHERE ph.phone_key IS NOT NULL
),
key_views AS (
    SELECT m.phone_key, l.viewed_at, l.device
    FROM page_views l JOIN (SELECT DISTINCT visitor_id, phone_key FROM visitor_keys WHERE phone_key IS NOT NULL) m
        USING (visitor_id)
    WHERE CAST(l.viewed_at AS DATE) <= DATE '2026-06-30'
)
SELECT DISTINCT o.person_id, 'web.device' AS tag_name, k.device AS tag_value
FROM key_views k JOIN owners o USING (phone_key)
WHERE k.device NOT IN ('', '未知')
