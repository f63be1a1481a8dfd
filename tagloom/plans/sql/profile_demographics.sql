-- Age, age band, gender, city and district per person (as of 2026-06-30).
WITH p AS (
    SELECT person_id, birthday, gender, city, district, date '2026-06-30' - birthday AS days FROM people
)
SELECT person_id, 'person.age' AS tag_name, printf('%.2f', round(days / 365.25, 2)) AS tag_value
FROM p WHERE birthday IS NOT NULL
UNION ALL
SELECT person_id, 'person.age_band',
       CASE WHEN days / 365.25 <= 20 THEN 'up to 20' WHEN days / 365.25 <= 25 THEN '21-25'
            WHEN days / 365.25 <= 30 THEN '26-30' WHEN days / 365.25 <= 35 THEN '31-35'
            WHEN days / 365.25 <= 40 THEN '36-40' WHEN days / 365.25 <= 45 THEN '41-45'
            WHEN days / 365.25 <= 50 THEN '46-50' WHEN days / 365.25 <= 55 THEN '51-55'
            WHEN days / 365.25 <= 60 THEN '56-60' WHEN days / 365.25 <= 65 THEN '61-65'
            ELSE 'over 65' END
FROM p WHERE birthday IS NOT NULL
UNION ALL
SELECT person_id, 'person.gender', CASE gender WHEN 1 THEN 'male' WHEN 2 THEN 'female' END
FROM p WHERE gender IN (1, 2)
UNION ALL
SELECT person_id, 'person.city', city FROM p WHERE city IS NOT NULL AND city NOT IN ('', '未知')
UNION ALL
SELECT person_id, 'person.district', district FROM p WHERE district IS NOT NULL AND district NOT IN ('', '未知')
