-- Exterior and interior colours of each person's transacting vehicles per horizon.
SELECT DISTINCT person_id, tag_name, tag_value
FROM (
    SELECT o.person_id, 'spend_' || t.h || '.exterior' AS tag_name, t.exterior AS tag_value
    FROM ({_spend_h}) t JOIN ({_owners}) o USING (phone_key)
    UNION ALL
    SELECT o.person_id, 'spend_' || t.h || '.interior', t.interior
    FROM ({_spend_h}) t JOIN ({_owners}) o USING (phone_key)
) x
WHERE tag_value IS NOT NULL AND tag_value NOT IN ('', '未知')
