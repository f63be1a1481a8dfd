-- Amount of the latest transaction of each of a person's vehicles, with two decimals.
SELECT DISTINCT o.person_id, 'spend_latest.amount' AS tag_name, printf('%.2f', CAST(l.amount AS DOUBLE)) AS tag_value
FROM ({_spend_latest}) l JOIN ({_owners}) o USING (phone_key)
WHERE l.amount IS NOT NULL
