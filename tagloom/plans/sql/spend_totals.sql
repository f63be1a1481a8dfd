-- Spend amount and count per person over 90 and 365 days, for keys with a transaction in the year.
SELECT o.person_id, 'spend_' || f.h || '.amount' AS tag_name, printf('%.2f', CAST(f.m AS DOUBLE)) AS tag_value
FROM ({_spend_key_totals}) f JOIN ({_owners}) o USING (phone_key)
UNION ALL
SELECT o.person_id, 'spend_' || f.h || '.count', CAST(f.f AS VARCHAR)
FROM ({_spend_key_totals}) f JOIN ({_owners}) o USING (phone_key)
