-- Persons with a non-null phone key.
SELECT p.person_id, ph.phone_key
FROM people p JOIN phones ph ON ph.pii_token = p.pii_token
WHERE ph.phone_key IS NOT NULL
