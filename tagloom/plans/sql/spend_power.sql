-- Spending power per person and horizon against exact quartiles: vehicles' latest amounts for latest,
-- people's totals (zeros included) for 90d and 365d.
WITH lat AS (SELECT * FROM ({_spend_latest}) x),
ql AS (SELECT quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.75) AS p75 FROM lat),
pt AS (
    SELECT o.person_id, k.h, k.m FROM ({_spend_key_totals}) k JOIN ({_owners}) o USING (phone_key)
),
qt AS (SELECT h, quantile_cont(m, 0.25) AS p25, quantile_cont(m, 0.75) AS p75 FROM pt GROUP BY h)
SELECT DISTINCT o.person_id, 'spend_latest.power' AS tag_name,
       CASE WHEN l.amount IS NULL OR l.amount < ql.p25 THEN 'low' WHEN l.amount < ql.p75 THEN 'mid' ELSE 'high' END
           AS tag_value
FROM lat l CROSS JOIN ql JOIN ({_owners}) o USING (phone_key)
UNION
SELECT DISTINCT pt.person_id, 'spend_' || pt.h || '.power',
       CASE WHEN pt.m IS NULL OR pt.m < qt.p25 THEN 'low' WHEN pt.m < qt.p75 THEN 'mid' ELSE 'high' END
FROM pt JOIN qt USING (h)
