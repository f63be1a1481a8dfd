-- Contacts per owner with the single latest contact of the key flagged.
WITH c AS ({_contacts}), o AS ({_owners}),
l AS (
    SELECT phone_key, arg_min(row_id, (age, CASE source WHEN 'lead' THEN 0 WHEN 'test_drive' THEN 1 ELSE 2 END, row_id))
           AS latest_row
    FROM c GROUP BY phone_key
)
SELECT c.row_id, o.person_id, c.source, c.type, c.item, c.dealer, c.dept, c.model_code, c.channel,
       c.event_date, c.age, (c.row_id = l.latest_row) AS is_latest
FROM c JOIN o USING (phone_key) JOIN l USING (phone_key)
