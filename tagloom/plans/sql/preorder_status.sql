-- Pre-order status of every person with a plain phone.
WITH n AS ({preorder_net_units}),
ps AS (SELECT phone, bool_or(net > 0) AS holder, bool_or(ordered >= 1) AS ever FROM n GROUP BY phone),
pp AS (SELECT p.person_id, ph.phone FROM people p JOIN phones ph ON ph.pii_token = p.pii_token
       WHERE ph.phone IS NOT NULL)
SELECT pp.person_id, 'preorder.status' AS tag_name,
       CASE WHEN coalesce(ps.holder, false) THEN 'yes' WHEN coalesce(ps.ever, false) THEN 'former' ELSE 'no' END
       AS tag_value
FROM pp LEFT JOIN ps USING (phone)
