-- Loyalty tier from m and f against their exact interpolated quartiles.
WITH av AS ({annual_value}),
q AS (SELECT quantile_cont(m, 0.25) AS p25, quantile_cont(m, 0.75) AS p75,
             quantile_cont(f, 0.25) AS f25, quantile_cont(f, 0.75) AS f75 FROM av)
SELECT person_id, 'grade.loyalty' AS tag_name,
       CASE WHEN f = 0 THEN 'zero' WHEN m = 0 THEN 'low'
            WHEN m < p25 AND f < f25 THEN 'lower' WHEN m < p25 AND f < f75 THEN 'mid'
            WHEN m < p75 AND f < f75 THEN 'upper' ELSE 'high' END AS tag_value
FROM av, q
