-- Test drives in the last 360 days ('0' for every key holder without) and days since the latest.
WITH o AS ({_owners}),
d AS (
    SELECT phone_key, count(*) AS n, min(date '2026-06-30' - CAST(event_ts AS DATE)) AS age
    FROM crm_contacts
    WHERE source = 'test_drive' AND phone_key IS NOT NULL
      AND date '2026-06-30' - CAST(event_ts AS DATE) BETWEEN 0 AND 360
    GROUP BY phone_key
)
SELECT o.person_id, 'test_drive.count' AS tag_name, CAST(coalesce(d.n, 0) AS VARCHAR) AS tag_value
FROM o LEFT JOIN d USING (phone_key)
UNION ALL
SELECT o.person_id, 'test_drive.days_since', CAST(d.age AS VARCHAR) FROM o JOIN d USING (phone_key)
