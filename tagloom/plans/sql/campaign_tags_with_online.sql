WITH owners AS (
    SELECT p.person_id, ph.phone_key FROM people p JOIN phones ph ON ph.pii_token = p.pii_token
    WHERE ph.phone_key IS NOT NULL
),
tags AS (
    SELECT t.messenger_id, t.tag_name, t.tagged_at
    FROM messenger_tags t
    WHERE date '2026-06-30' - CAST(t.tagged_at AS DATE) BETWEEN 0 AND 365
      AND (t.tag_name IN (SELECT activity FROM activities) OR contains(t.tag_name, '活動'))
),
once AS (SELECT DISTINCT messenger_id, CAST(tagged_at AS DATE) AS event_date, tag_name FROM tags),
acc AS (SELECT DISTINCT messenger_id, phone_key FROM web_accounts
        WHERE messenger_id IS NOT NULL AND phone_key IS NOT NULL),
p AS (
    SELECT phone_key, 'offline' AS type, CAST(date '2026-06-30' - CAST(event_ts AS DATE) AS INTEGER) AS age,
           0 AS type_rank, row_id
    FROM crm_contacts
    WHERE source = 'lead' AND phone_key IS NOT NULL AND campaign IS NOT NULL
      AND date '2026-06-30' - CAST(event_ts AS DATE) BETWEEN 0 AND 365
    UNION ALL
    SELECT a.phone_key, 'online', CAST(date '2026-06-30' - x.event_date AS INTEGER), 1, NULL
    FROM once x JOIN acc a USING (messenger_id)
),
latest AS (
    SELECT phone_key, type, age FROM (
        SELECT *, row_number() OVER (PARTITION BY phone_key ORDER BY age, type_rank, row_id NULLS FIRST) AS r FROM p
    ) x WHERE r = 1
),
w AS (SELECT * FROM (VALUES ('90d', 90), ('180d', 180), ('365d', 365)) AS w(h, days)),
per_type AS (SELECT p.phone_key, w.h, p.type, count(*) AS n FROM p JOIN w ON p.age <= w.days GROUP BY ALL),
cnt AS (SELECT phone_key, h, sum(n) AS n FROM per_type GROUP BY ALL),
top AS (
    SELECT phone_key, h, type FROM (
        SELECT *, row_number() OVER (PARTITION BY phone_key, h ORDER BY n DESC, type) AS r FROM per_type
    ) x WHERE r = 1
),
key_tags AS (
    SELECT phone_key, 'campaign_latest.type' AS tag_name, type AS tag_value FROM latest
    UNION ALL SELECT phone_key, 'campaign_latest.days_since', CAST(age AS VARCHAR) FROM latest
    UNION ALL SELECT phone_key, 'campaign_' || h || '.top_type', type FROM top
    UNION ALL SELECT phone_key, 'campaign_' || h || '.count', CAST(n AS VARCHAR) FROM cnt
    UNION ALL
    SELECT DISTINCT phone_key, 'campaign_365d.count', '0' FROM owners
    WHERE phone_key NOT IN (SELECT phone_key FROM cnt WHERE h = '365d')
)
SELECT DISTINCT o.person_id, k.tag_name, k.tag_value FROM key_tags k JOIN owners o USING (phone_key)
