-- Maturity score: newest car's age in years (two decimals) against the repurchase gap in years, one decimal,
-- and its level from the shown score.
WITH newest AS (
    SELECT phone_key, max(delivered_on) AS d FROM vehicles
    WHERE phone_key IS NOT NULL AND delivered_on IS NOT NULL GROUP BY phone_key
),
x AS (
    SELECT o.person_id,
           round(CAST(CAST((date '2026-06-30' - n.d) / 365.25 AS VARCHAR) AS DECIMAL(38, 12)), 2) AS age,
           g.gap_days
    FROM ({_owners}) o JOIN newest n USING (phone_key) JOIN ({profile_repurchase_gap}) g USING (person_id)
),
s AS (
    SELECT person_id,
           round(CAST(CAST(100.0 * CAST(age AS DOUBLE) / (gap_days / 365.25) AS VARCHAR) AS DECIMAL(38, 12)), 1)
               AS score
    FROM x WHERE gap_days <> 0
)
SELECT person_id, 'grade.maturity' AS tag_name, printf('%.1f', score) AS tag_value FROM s
UNION ALL
SELECT person_id, 'grade.maturity_level',
       CASE WHEN score <= 80 THEN 'low' WHEN score <= 120 THEN 'mid' ELSE 'high' END
FROM s
