-- Registration and first/last lead, test drive, purchase and delivery times per person.
SELECT person_id, tag_name, strftime(ts, '%Y-%m-%d %H:%M:%S') AS tag_value
FROM (
    SELECT person_id, 'milestone.registered' AS tag_name, registered_at AS ts FROM people
    UNION ALL SELECT person_id, 'milestone.first_lead', first_lead_at FROM people
    UNION ALL SELECT person_id, 'milestone.last_lead', last_lead_at FROM people
    UNION ALL SELECT person_id, 'milestone.first_test_drive', first_test_drive_at FROM people
    UNION ALL SELECT person_id, 'milestone.last_test_drive', last_test_drive_at FROM people
    UNION ALL SELECT person_id, 'milestone.first_purchase', first_purchase_at FROM people
    UNION ALL SELECT person_id, 'milestone.last_purchase', last_purchase_at FROM people
    UNION ALL SELECT person_id, 'milestone.first_delivery', first_delivery_at FROM people
    UNION ALL SELECT person_id, 'milestone.last_delivery', last_delivery_at FROM people
) m
WHERE ts IS NOT NULL
