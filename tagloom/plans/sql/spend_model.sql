-- Model name, seats, energy and body style of each person's transacting cars per horizon.
SELECT DISTINCT person_id, tag_name, tag_value
FROM (
    SELECT o.person_id, 'spend_' || t.h || '.model' AS tag_name, m.model AS tag_value
    FROM ({_spend_h}) t JOIN ({_owners}) o USING (phone_key) JOIN car_models m ON m.model_code = t.model_code
    UNION ALL
    SELECT o.person_id, 'spend_' || t.h || '.seats', CAST(m.seats AS VARCHAR)
    FROM ({_spend_h}) t JOIN ({_owners}) o USING (phone_key) JOIN car_models m ON m.model_code = t.model_code
    UNION ALL
    SELECT o.person_id, 'spend_' || t.h || '.energy', m.energy
    FROM ({_spend_h}) t JOIN ({_owners}) o USING (phone_key) JOIN car_models m ON m.model_code = t.model_code
    UNION ALL
    SELECT o.person_id, 'spend_' || t.h || '.body', m.body
    FROM ({_spend_h}) t JOIN ({_owners}) o USING (phone_key) JOIN car_models m ON m.model_code = t.model_code
) x
WHERE tag_value IS NOT NULL AND tag_value NOT IN ('', '未知')
