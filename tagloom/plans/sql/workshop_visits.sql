-- Distinct settled visits and lines per plate in the trailing year (as of 2026-06-30).
WITH l AS (
    SELECT DISTINCT * FROM workshop_lines
    WHERE status = 'settled' AND plate IS NOT NULL
      AND date '2026-06-30' - event_date BETWEEN 0 AND 365
)
SELECT plate,
       count(DISTINCT struct_pack(d := dealer, e := dept, n := substr(order_no, 1, 10))) AS visits,
       count(DISTINCT row_id) AS lines
FROM l GROUP BY plate
