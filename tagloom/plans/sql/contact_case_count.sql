-- Cases per person over 90 and 365 days; zero gives no row.
WITH c AS ({_contacts}), o AS ({_owners}),
k AS (
    SELECT phone_key, '90d' AS h, count(*) AS n FROM c WHERE source = 'case' AND age <= 90 GROUP BY phone_key
    UNION ALL SELECT phone_key, '365d', count(*) FROM c WHERE source = 'case' GROUP BY phone_key
)
SELECT o.person_id, 'contact_' || k.h || '.case_count' AS tag_name, CAST(k.n AS VARCHAR) AS tag_value
FROM k JOIN o USING (phone_key)
