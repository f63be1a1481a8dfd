-- Amount band (right-closed 2000-wide steps) of each person's transaction amounts per horizon.
SELECT DISTINCT o.person_id, 'spend_' || a.h || '.band' AS tag_name,
       CASE WHEN a.amount <= 2000 THEN '0-2000' WHEN a.amount <= 4000 THEN '2000-4000'
            WHEN a.amount <= 6000 THEN '4000-6000' WHEN a.amount <= 8000 THEN '6000-8000'
            WHEN a.amount <= 10000 THEN '8000-10000' ELSE '>10000' END AS tag_value
FROM ({_spend_amounts}) a JOIN ({_owners}) o USING (phone_key)
WHERE a.amount > 0
