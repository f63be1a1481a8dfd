-- Mean km per day between consecutive visits among each plate's three latest settled visits of the year.
WITH lines AS (
    SELECT DISTINCT * FROM workshop_lines
    WHERE status = 'settled' AND plate IS NOT NULL AND date '2026-06-30' - event_date BETWEEN 0 AND 365
),
visits AS (
    SELECT plate, odometer, event_date, row_id
    FROM (SELECT *, row_number() OVER (PARTITION BY dealer, dept, plate, substr(order_no, 1, 10) ORDER BY row_id) AS rn
          FROM lines) r
    WHERE rn = 1
),
last3 AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY plate ORDER BY event_date DESC, row_id) AS k FROM visits
    ) r
    WHERE k <= 3
),
pairs AS (
    SELECT plate,
           odometer - lag(odometer) OVER (PARTITION BY plate ORDER BY k DESC) AS dk,
           event_date - lag(event_date) OVER (PARTITION BY plate ORDER BY k DESC) AS dd
    FROM last3
)
SELECT plate, avg(dk / dd) AS km_per_day
FROM pairs
WHERE dk IS NOT NULL AND dd <> 0
GROUP BY plate
