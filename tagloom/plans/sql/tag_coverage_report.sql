-- Tags that people get or the catalogue lists: number of people and values, and the most common value.
WITH given AS (SELECT DISTINCT person_id, family, tag_name, tag_value FROM ({all_families_run}) r),
per_value AS (SELECT family, tag_name, tag_value, count(*) AS n FROM given GROUP BY ALL),
top AS (
    SELECT family, tag_name, count(*) AS distinct_values, first(tag_value ORDER BY n DESC, tag_value) AS top_value
    FROM per_value GROUP BY ALL
),
persons AS (SELECT family, tag_name, count(DISTINCT person_id) AS persons FROM given GROUP BY ALL),
listed AS (SELECT DISTINCT family, tag_name FROM tag_catalogue WHERE brand = 'AURA' AND retired_at IS NULL)
SELECT coalesce(p.family, l.family) AS family, coalesce(p.tag_name, l.tag_name) AS tag_name,
       l.tag_name IS NOT NULL AS listed, coalesce(p.persons, 0) AS persons,
       coalesce(t.distinct_values, 0) AS distinct_values, t.top_value,
       coalesce(p.persons, 0) / (SELECT count(*) FROM people) AS share
FROM persons p JOIN top t USING (family, tag_name)
FULL JOIN listed l ON l.family = p.family AND l.tag_name = p.tag_name
