-- Warranty, insurance and points flags of every owned vehicle.
WITH o AS ({_owners}),
v AS (SELECT * FROM vehicles WHERE plate IS NOT NULL AND phone_key IS NOT NULL),
f AS (
    SELECT phone_key, 'vehicle.warranty_expired' AS tag_name,
           CASE WHEN warranty_ends <= date '2026-06-30' THEN 'yes' ELSE 'no' END AS tag_value FROM v
    UNION ALL SELECT phone_key, 'vehicle.insurance_expired',
           CASE WHEN insurance_ends <= date '2026-06-30' THEN 'yes' ELSE 'no' END FROM v
    UNION ALL SELECT phone_key, 'vehicle.has_points', CASE WHEN points >= 0 THEN 'yes' ELSE 'no' END FROM v
    UNION ALL SELECT phone_key, 'vehicle.points_expired',
           CASE WHEN points_end <= date '2026-06-30' THEN 'yes' ELSE 'no' END FROM v WHERE points_end IS NOT NULL
)
SELECT DISTINCT o.person_id, f.tag_name, f.tag_value FROM f JOIN o USING (phone_key)
