-- Site name and city of the dealer sites of each person's transactions per horizon.
SELECT DISTINCT person_id, tag_name, tag_value
FROM (
    SELECT o.person_id, 'spend_' || t.h || '.site' AS tag_name, s.site AS tag_value
    FROM ({_spend_h}) t JOIN ({_owners}) o USING (phone_key)
    JOIN (SELECT DISTINCT dealer, dept, site, city FROM dealer_sites) s ON s.dealer = t.dealer AND s.dept = t.dept
    UNION ALL
    SELECT o.person_id, 'spend_' || t.h || '.city', s.city
    FROM ({_spend_h}) t JOIN ({_owners}) o USING (phone_key)
    JOIN (SELECT DISTINCT dealer, dept, site, city FROM dealer_sites) s ON s.dealer = t.dealer AND s.dept = t.dept
) x
WHERE tag_value IS NOT NULL AND tag_value NOT IN ('', '未知')
