-- Every person with phone key, plain phone and each web account of that key.
SELECT p.person_id, p.pii_token, ph.phone_key, ph.phone, w.member_id, w.uuid
FROM people p
LEFT JOIN phones ph ON ph.pii_token = p.pii_token
LEFT JOIN web_accounts w ON w.phone_key = ph.phone_key
