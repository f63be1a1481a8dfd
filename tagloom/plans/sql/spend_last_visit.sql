-- Amount of each plate's latest settled visit on its latest date.
WITH l AS (
    SELECT DISTINCT * FROM workshop_lines
    WHERE status = 'settled' AND plate IS NOT NULL AND date '2026-06-30' - event_date BETWEEN 0 AND 365
),
last AS (SELECT plate, max(event_date) AS last_date FROM l GROUP BY plate),
vd AS (
    SELECT l.plate, l.dealer, l.dept, substr(l.order_no, 1, 10) AS visit_no, min(l.row_id) AS first_row,
           coalesce(sum(l.amount), 0) AS amount
    FROM l JOIN last ON last.plate = l.plate AND l.event_date = last.last_date
    GROUP BY l.plate, l.dealer, l.dept, substr(l.order_no, 1, 10)
)
SELECT vd.plate, last.last_date, CAST(arg_min(vd.amount, vd.first_row) AS BIGINT) AS amount
FROM vd JOIN last USING (plate)
GROUP BY vd.plate, last.last_date
