WITH owners AS (
    SELECT p.person_id, ph.phone_key FROM people p JOIN phones ph ON ph.pii_token = p.pii_token
    WHERE ph.phone_key IS NOT NULL
),
key_views AS (
    SELECT m.phone_key, l.viewed_at, l.device
    FROM page_views l JOIN (SELECT DISTINCT visitor_id, phone_key FROM visitor_keys WHERE phone_key IS NOT NULL) m
        USING (visitor_id)
    WHERE CAST(l.viewed_at AS DATE) <= DATE '2026-06-30'
),
counted AS (SELECT phone_key, printf('%02d:00-%02d:00', hour(viewed_at), hour(viewed_at) + 1) AS v, count(*) AS n FROM key_views GROUP BY ALL),
top AS (
    SELECT phone_key, v FROM (
        SELECT *, row_number() OVER (PARTITION BY phone_key ORDER BY n DESC, v) AS r FROM counted WHERE v IS NOT NULL
    ) x WHERE r <= 3
)
SELECT DISTINCT o.person_id, 'web.top_hour' AS tag_name, t.v AS tag_value
FROM top t JOIN owners o USING (phone_key)
WHERE t.v NOT IN ('', '未知')
