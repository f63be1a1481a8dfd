-- Type and age of each key's latest participation (latest date, then lowest row_id).
WITH p AS ({_participations}), o AS ({_owners}),
l AS (SELECT phone_key, arg_min(type, (age, row_id)) AS type, min(age) AS age FROM p GROUP BY phone_key)
SELECT o.person_id, 'campaign_latest.type' AS tag_name, l.type AS tag_value FROM o JOIN l USING (phone_key)
UNION ALL
SELECT o.person_id, 'campaign_latest.days_since', CAST(l.age AS VARCHAR) FROM o JOIN l USING (phone_key)
