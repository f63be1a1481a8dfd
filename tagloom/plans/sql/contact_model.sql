-- Model name, energy, body style and seats of the cars each person asked about, per horizon.
SELECT DISTINCT person_id, tag_name, tag_value
FROM (
    SELECT o.person_id, c.h, 'model' AS item, m.model AS tag_value,
           'contact_' || c.h || '.model' AS tag_name
    FROM ({_contacts_h}) c JOIN ({_owners}) o USING (phone_key) JOIN car_models m ON m.model_code = c.model_code
    UNION ALL
    SELECT o.person_id, c.h, 'energy', m.energy, 'contact_' || c.h || '.energy'
    FROM ({_contacts_h}) c JOIN ({_owners}) o USING (phone_key) JOIN car_models m ON m.model_code = c.model_code
    UNION ALL
    SELECT o.person_id, c.h, 'body', m.body, 'contact_' || c.h || '.body'
    FROM ({_contacts_h}) c JOIN ({_owners}) o USING (phone_key) JOIN car_models m ON m.model_code = c.model_code
    UNION ALL
    SELECT o.person_id, c.h, 'seats', CAST(m.seats AS VARCHAR), 'contact_' || c.h || '.seats'
    FROM ({_contacts_h}) c JOIN ({_owners}) o USING (phone_key) JOIN car_models m ON m.model_code = c.model_code
) t
WHERE tag_value IS NOT NULL AND tag_value NOT IN ('', '未知')
