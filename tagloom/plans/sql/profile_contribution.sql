-- Contribution tier against exact interpolated quartiles of yearly spend m.
WITH av AS (
    {annual_value}
),
q AS (
    SELECT quantile_cont(m, 0.25) AS p25, quantile_cont(m, 0.75) AS p75 FROM av
)
SELECT av.person_id, 'grade.contribution' AS tag_name,
       CASE WHEN m = 0 THEN 'zero' WHEN m < p25 THEN 'low' WHEN m < p75 THEN 'mid' ELSE 'high' END AS tag_value
FROM av, q
