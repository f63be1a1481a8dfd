-- Participation counts per horizon; the yearly count is 0 for every person with a key.
WITH p AS ({_participations}), o AS ({_owners}),
h AS (
    SELECT phone_key, '90d' AS h, count(*) AS n FROM p WHERE age <= 90 GROUP BY phone_key
    UNION ALL SELECT phone_key, '180d', count(*) FROM p WHERE age <= 180 GROUP BY phone_key
),
y AS (SELECT phone_key, count(*) AS n FROM p GROUP BY phone_key)
SELECT o.person_id, 'campaign_' || h.h || '.count' AS tag_name, CAST(h.n AS VARCHAR) AS tag_value
FROM o JOIN h ON h.phone_key = o.phone_key
UNION ALL
SELECT o.person_id, 'campaign_365d.count', CAST(coalesce(y.n, 0) AS VARCHAR)
FROM o LEFT JOIN y ON y.phone_key = o.phone_key
