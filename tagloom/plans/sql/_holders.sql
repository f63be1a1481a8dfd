-- Persons whose plain phone holds net pre-order units on some project, with their phone key.
SELECT p.person_id, ph.phone_key
FROM people p JOIN phones ph ON ph.pii_token = p.pii_token
WHERE ph.phone IN (SELECT phone FROM ({preorder_net_units}) n WHERE net > 0)
