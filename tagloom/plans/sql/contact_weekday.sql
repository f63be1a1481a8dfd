-- Distinct English day names of contact dates per person and horizon.
SELECT DISTINCT o.person_id, 'contact_' || c.h || '.weekday' AS tag_name, dayname(c.event_date) AS tag_value
FROM ({_contacts_h}) c JOIN ({_owners}) o USING (phone_key)
