-- Participations attached to every person holding the key.
SELECT p.row_id, o.person_id, p.campaign, p.type, p.event_date, p.age
FROM ({_participations}) p JOIN ({_owners}) o ON o.phone_key = p.phone_key
