-- Each vehicle's latest transaction: latest date, a sale before a service, then lowest row_id.
SELECT * EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY plate ORDER BY event_date DESC, CASE type WHEN 'new car' THEN 0 ELSE 1 END, row_id) AS rn
    FROM ({_spend_tx}) t
) r
WHERE rn = 1
