-- Membership tags per person.
SELECT person_id, tag_name, tag_value FROM (
    SELECT person_id, 'member.sso_id' AS tag_name, CASE WHEN is_sso_member = 1 THEN sso_id END AS tag_value FROM people
    UNION ALL SELECT person_id, 'member.is_member', CASE WHEN member_type = 1 THEN 'yes' ELSE 'no' END FROM people
    UNION ALL SELECT person_id, 'member.lead_status',
        CASE lead_status WHEN 'D' THEN 'lost or stale' WHEN 'C' THEN 'converted' WHEN 'N' THEN 'undefined'
                         WHEN 'Y' THEN 'known lead' END FROM people
    UNION ALL SELECT person_id, 'member.is_owner',
        CASE is_owner WHEN 1 THEN 'yes' WHEN 0 THEN 'no' WHEN -1 THEN 'former' END FROM people
    UNION ALL SELECT person_id, 'member.is_driver',
        CASE is_driver WHEN 1 THEN 'yes' WHEN 0 THEN 'no' WHEN -1 THEN 'former' END FROM people
    UNION ALL SELECT person_id, 'member.has_messenger',
        CASE WHEN messenger_id IS NOT NULL AND messenger_id <> '' THEN 'yes' ELSE 'no' END FROM people
    UNION ALL SELECT person_id, 'member.channel', CASE channel WHEN 1 THEN 'offline' WHEN 2 THEN 'online' END FROM people
    UNION ALL SELECT person_id, 'member.has_car', CASE WHEN is_owner = 1 THEN 'yes' ELSE 'no' END FROM people
) t
WHERE tag_value IS NOT NULL AND tag_value NOT IN ('', '未知')
