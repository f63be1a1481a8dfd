-- Contacts per horizon: 90d and 365d by age, and latest as the single latest contact per phone key
-- (latest date, then lead, test drive, case, then lowest row_id).
SELECT row_id, phone_key, source, type, item, dealer, dept, model_code, channel, category, event_date, age, w.h
FROM ({_contacts}) c JOIN (VALUES ('90d', 90), ('365d', 365)) AS w(h, days) ON c.age <= w.days
UNION ALL
SELECT row_id, phone_key, source, type, item, dealer, dept, model_code, channel, category, event_date, age,
       'latest' AS h
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY phone_key
        ORDER BY event_date DESC,
                 CASE source WHEN 'lead' THEN 0 WHEN 'test_drive' THEN 1 WHEN 'case' THEN 2 ELSE 3 END,
                 row_id) AS rn
    FROM ({_contacts})
) ranked
WHERE rn = 1
