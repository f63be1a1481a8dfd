-- Connected components of people linked by a shared phone key or a shared non-empty messenger id:
-- every label reachable through shared links, then the smallest one.
WITH RECURSIVE links AS (
    SELECT p.person_id, 'k:' || ph.phone_key AS link
    FROM people p JOIN phones ph ON ph.pii_token = p.pii_token
    WHERE ph.phone_key IS NOT NULL
    UNION
    SELECT person_id, 'm:' || messenger_id FROM people WHERE messenger_id IS NOT NULL AND messenger_id <> ''
),
reach(person_id, label) AS (
    SELECT person_id, person_id FROM people
    UNION
    SELECT b.person_id, r.label
    FROM reach r JOIN links a ON a.person_id = r.person_id JOIN links b ON b.link = a.link
),
comp AS (SELECT person_id, min(label) AS household_id FROM reach GROUP BY person_id)
SELECT person_id, household_id, count(*) OVER (PARTITION BY household_id) AS size FROM comp
