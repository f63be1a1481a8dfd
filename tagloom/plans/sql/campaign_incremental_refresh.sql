-- Campaign tags of the persons whose phone key received CRM rows after the last run (2026-06-01 00:00:00).
WITH changed AS (
    SELECT DISTINCT phone_key FROM crm_contacts
    WHERE loaded_at > TIMESTAMP '2026-06-01 00:00:00' AND phone_key IS NOT NULL
),
affected AS (
    SELECT o.person_id FROM ({_owners}) o WHERE o.phone_key IN (SELECT phone_key FROM changed)
)
SELECT DISTINCT person_id, tag_name, tag_value
FROM (
    SELECT person_id, tag_name, tag_value FROM ({campaign_latest}) a
    UNION ALL SELECT person_id, tag_name, tag_value FROM ({campaign_top_type}) b
    UNION ALL SELECT person_id, tag_name, tag_value FROM ({campaign_count}) c
) u
WHERE person_id IN (SELECT person_id FROM affected)
