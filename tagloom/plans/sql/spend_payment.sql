-- Payment methods of each person's car orders per horizon.
SELECT DISTINCT o.person_id, 'spend_' || t.h || '.payment' AS tag_name, t.payment AS tag_value
FROM ({_spend_h}) t JOIN ({_owners}) o USING (phone_key)
WHERE t.payment IS NOT NULL AND t.payment NOT IN ('', '未知')
