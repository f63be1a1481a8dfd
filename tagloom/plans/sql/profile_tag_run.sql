-- The profile run's stored rows: the distinct profile tags in the long layout, with catalogue ids, one row per
-- web account, stamped with the default run time (midnight after the run date).
WITH tags AS (
    SELECT DISTINCT person_id, tag_name, tag_value
    FROM (
        SELECT person_id, tag_name, tag_value FROM ({profile_membership}) q0
        UNION ALL
        SELECT person_id, tag_name, tag_value FROM ({profile_demographics}) q1
        UNION ALL
        SELECT person_id, tag_name, tag_value FROM ({profile_milestones}) q2
        UNION ALL
        SELECT person_id, tag_name, tag_value FROM ({profile_location}) q3
        UNION ALL
        SELECT person_id, tag_name, tag_value FROM ({profile_vehicle_flags}) q4
        UNION ALL
        SELECT person_id, tag_name, tag_value FROM ({profile_fleet}) q5
        UNION ALL
        SELECT person_id, tag_name, tag_value FROM ({profile_service_recency}) q6
        UNION ALL
        SELECT person_id, tag_name, tag_value FROM ({profile_contribution}) q7
        UNION ALL
        SELECT person_id, tag_name, tag_value FROM ({profile_loyalty}) q8
        UNION ALL
        SELECT person_id, tag_name, tag_value FROM ({profile_value_class}) q9
        UNION ALL
        SELECT person_id, tag_name, tag_value FROM ({profile_maturity}) q10
        UNION ALL
        SELECT person_id, tag_name, tag_value FROM ({profile_usage}) q11
        UNION ALL
        SELECT person_id, tag_name, tag_value FROM ({profile_test_drives}) q12
        UNION ALL
        SELECT person_id, tag_name, tag_value FROM ({preorder_status}) q13
        UNION ALL
        SELECT person_id, tag_name, tag_value FROM ({preorder_heat}) q14
    ) u
    WHERE tag_value IS NOT NULL AND tag_value NOT IN ('', '未知')
),
cat AS (
    SELECT tag_name, min(tag_id) AS tag_id FROM tag_catalogue
    WHERE brand = 'AURA' AND family = 'profile' AND retired_at IS NULL
    GROUP BY tag_name
)
SELECT t.person_id, 'profile' AS family,
       CASE WHEN strpos(t.tag_name, '.') > 0 THEN substr(t.tag_name, 1, strpos(t.tag_name, '.') - 1)
            ELSE t.tag_name END AS tag_group,
       CASE WHEN strpos(t.tag_name, '.') > 0 THEN substr(t.tag_name, strpos(t.tag_name, '.') + 1) END AS tag_item,
       t.tag_name, t.tag_value, cat.tag_id, a.member_id,
       TIMESTAMP '2026-07-01 00:00:00' AS created_at, TIMESTAMP '2026-07-01 00:00:00' AS updated_at,
       'profile_tag_run' AS created_by
FROM tags t LEFT JOIN cat USING (tag_name) JOIN ({_person_accounts}) a USING (person_id)
