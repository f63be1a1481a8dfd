-- Distinct lead channels per person and horizon.
SELECT DISTINCT o.person_id, 'contact_' || c.h || '.channel' AS tag_name, c.channel AS tag_value
FROM ({_contacts_h}) c JOIN ({_owners}) o USING (phone_key)
WHERE c.source = 'lead' AND c.channel IS NOT NULL AND c.channel NOT IN ('', '未知')
