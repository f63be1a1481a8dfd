-- Stored longitude, latitude (six decimals) and workshop distance (one decimal) per person; NaN is null.
-- Rounding is half away from zero on each double's shortest decimal form.
SELECT person_id, 'location.longitude' AS tag_name,
       printf('%.6f', round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)), 6)) AS tag_value
FROM people WHERE longitude IS NOT NULL AND NOT isnan(longitude)
UNION ALL
SELECT person_id, 'location.latitude', printf('%.6f', round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)), 6))
FROM people WHERE latitude IS NOT NULL AND NOT isnan(latitude)
UNION ALL
SELECT person_id, 'location.workshop_km',
       printf('%.1f', round(CAST(CAST(workshop_km AS VARCHAR) AS DECIMAL(38, 12)), 1))
FROM people WHERE workshop_km IS NOT NULL AND NOT isnan(workshop_km)
