-- Days since the latest workshop line of the year (any status) on any owned vehicle.
WITH o AS ({_owners}),
v AS (SELECT DISTINCT plate, phone_key FROM vehicles WHERE plate IS NOT NULL AND phone_key IS NOT NULL),
k AS (
    SELECT v.phone_key, min(date '2026-06-30' - l.event_date) AS age
    FROM workshop_lines l JOIN v ON v.plate = l.plate
    WHERE date '2026-06-30' - l.event_date BETWEEN 0 AND 365
    GROUP BY v.phone_key
)
SELECT o.person_id, 'vehicle.days_since_service' AS tag_name, CAST(k.age AS VARCHAR) AS tag_value
FROM o JOIN k USING (phone_key)
