-- Mean daily distance per person: per plate, odometer range over date range of its settled visits of the year.
WITH lines AS (
    SELECT DISTINCT * FROM workshop_lines
    WHERE status = 'settled' AND date '2026-06-30' - event_date BETWEEN 0 AND 365
),
visits AS (
    SELECT plate, odometer, event_date
    FROM (SELECT *, row_number() OVER (PARTITION BY dealer, dept, plate, substr(order_no, 1, 10) ORDER BY row_id) AS rn
          FROM lines) r
    WHERE rn = 1
),
per_plate AS (
    SELECT plate, (max(odometer) - min(odometer)) / nullif(max(event_date) - min(event_date), 0) AS d
    FROM visits GROUP BY plate
)
SELECT o.person_id, 'vehicle.daily_distance' AS tag_name,
       printf('%.2f', round(CAST(CAST(avg(pp.d) AS VARCHAR) AS DECIMAL(38, 12)), 2)) AS tag_value
FROM vehicles v JOIN per_plate pp ON pp.plate = v.plate JOIN ({_owners}) o ON o.phone_key = v.phone_key
WHERE pp.d IS NOT NULL
GROUP BY o.person_id
