-- Cities of the dealer sites of each person's contacts per horizon (cases have no site).
SELECT DISTINCT o.person_id, 'contact_' || c.h || '.city' AS tag_name, s.city AS tag_value
FROM ({_contacts_h}) c
JOIN ({_owners}) o USING (phone_key)
JOIN (SELECT DISTINCT dealer, dept, city FROM dealer_sites) s ON s.dealer = c.dealer AND s.dept = c.dept
WHERE s.city IS NOT NULL AND s.city NOT IN ('', '未知')
