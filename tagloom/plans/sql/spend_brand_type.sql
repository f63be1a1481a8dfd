-- Brand and transaction types per person and horizon.
SELECT DISTINCT o.person_id, 'spend_' || t.h || '.brand' AS tag_name, 'AURA' AS tag_value
FROM ({_spend_h}) t JOIN ({_owners}) o USING (phone_key)
UNION
SELECT DISTINCT o.person_id, 'spend_' || t.h || '.type', t.type
FROM ({_spend_h}) t JOIN ({_owners}) o USING (phone_key)
