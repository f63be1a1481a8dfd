-- Days since each person's latest contact.
SELECT o.person_id, 'contact_latest.days_since' AS tag_name, CAST(min(c.age) AS VARCHAR) AS tag_value
FROM ({_contacts}) c JOIN ({_owners}) o USING (phone_key)
GROUP BY o.person_id
