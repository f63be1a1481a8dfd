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
once AS (
    SELECT messenger_id, CAST(tagged_at AS DATE) AS event_date, tag_name, max(tagged_at) AS tagged_at
    FROM tags GROUP BY ALL
),
acc AS (SELECT DISTINCT messenger_id, phone_key FROM web_accounts
        WHERE messenger_id IS NOT NULL AND phone_key IS NOT NULL)
SELECT o.person_id, x.messenger_id, x.tag_name AS campaign, 'online' AS type, x.event_date,
       CAST(date '2026-06-30' - x.event_date AS INTEGER) AS age
FROM once x JOIN acc a USING (messenger_id) JOIN owners o ON o.phone_key = a.phone_key
