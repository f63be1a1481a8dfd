-- Vehicle count, repeat-buyer flag and each vehicle's age in years, for owners.
WITH owned AS (
    SELECT o.person_id, v.delivered_on
    FROM vehicles v JOIN ({_owners}) o ON o.phone_key = v.phone_key
)
SELECT person_id, 'vehicle.count' AS tag_name, CAST(count(*) AS VARCHAR) AS tag_value FROM owned GROUP BY person_id
UNION ALL
SELECT person_id, 'vehicle.repeat_buyer', CASE WHEN count(*) > 1 THEN 'yes' ELSE 'no' END FROM owned GROUP BY person_id
UNION ALL
SELECT DISTINCT person_id, 'vehicle.age', printf('%.2f', round((date '2026-06-30' - delivered_on) / 365.25, 2))
FROM owned WHERE delivered_on IS NOT NULL
