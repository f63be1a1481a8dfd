-- Brand, type and item of each person's contacts per horizon.
SELECT DISTINCT person_id, tag_name, tag_value
FROM (
    SELECT o.person_id, 'contact_' || c.h || '.brand' AS tag_name, 'AURA' AS tag_value
    FROM ({_contacts_h}) c JOIN ({_owners}) o USING (phone_key)
    UNION ALL
    SELECT o.person_id, 'contact_' || c.h || '.type', c.type
    FROM ({_contacts_h}) c JOIN ({_owners}) o USING (phone_key)
    UNION ALL
    SELECT o.person_id, 'contact_' || c.h || '.item', c.item
    FROM ({_contacts_h}) c JOIN ({_owners}) o USING (phone_key)
) t
WHERE tag_value IS NOT NULL AND tag_value NOT IN ('', '未知')
