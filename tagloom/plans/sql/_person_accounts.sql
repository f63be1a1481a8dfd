-- One row per person and web account of the person's phone key, or one row with a null member_id.
SELECT p.person_id, w.member_id
FROM people p
LEFT JOIN phones ph ON ph.pii_token = p.pii_token
LEFT JOIN web_accounts w ON w.phone_key = ph.phone_key
