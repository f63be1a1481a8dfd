-- Weekend if more than 60% of a person's contacts in the window fall on Saturday or Sunday.
WITH c AS ({_contacts}), o AS ({_owners}),
w AS (
    SELECT phone_key, '90d' AS h, sum(CASE WHEN dayofweek(event_date) IN (0, 6) THEN 1 ELSE 0 END) AS we, count(*) AS n
    FROM c WHERE age <= 90 GROUP BY phone_key
    UNION ALL
    SELECT phone_key, '365d', sum(CASE WHEN dayofweek(event_date) IN (0, 6) THEN 1 ELSE 0 END), count(*)
    FROM c GROUP BY phone_key
)
SELECT o.person_id, 'contact_' || w.h || '.habit' AS tag_name,
       CASE WHEN 5 * w.we > 3 * w.n THEN 'weekend' ELSE 'weekday' END AS tag_value
FROM w JOIN o USING (phone_key)
