-- Average-rank percentile of each person's amounts within all amounts of the same horizon, four decimals.
WITH a AS (SELECT * FROM ({_spend_amounts}) x WHERE amount IS NOT NULL),
c AS (SELECT h, amount, count(*) AS cnt FROM a GROUP BY h, amount),
r AS (
    SELECT h, amount, cnt,
           coalesce(sum(cnt) OVER (PARTITION BY h ORDER BY amount ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS below,
           sum(cnt) OVER (PARTITION BY h) AS n
    FROM c
),
-- rank = (2 * below + cnt + 1) / (2 * n), rounded half up to 1e-4 in integer arithmetic.
e AS (SELECT h, amount, CAST((20000 * (2 * below + cnt + 1) + 2 * n) // (4 * n) AS BIGINT) AS e4 FROM r)
SELECT DISTINCT o.person_id, 'spend_' || a.h || '.percentile' AS tag_name,
       printf('%d.%04d', e.e4 // 10000, e.e4 % 10000) AS tag_value
FROM a JOIN e USING (h, amount) JOIN ({_owners}) o USING (phone_key)
