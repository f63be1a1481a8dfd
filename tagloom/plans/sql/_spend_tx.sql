-- Transactions of the trailing year on listed vehicles: valid car orders and settled workshop lines (exact
-- repeats once); a service row takes the vehicle's model and its last-visit amount.
WITH veh AS (
    SELECT plate, phone_key, model_code, exterior, interior FROM vehicles WHERE plate IS NOT NULL
),
lv AS ({spend_last_visit}),
lines AS (
    SELECT DISTINCT * FROM workshop_lines
    WHERE status = 'settled' AND date '2026-06-30' - event_date BETWEEN 0 AND 365
)
SELECT o.row_id, 'new car' AS type, o.plate, v.phone_key, o.dealer, o.dept, o.event_date,
       CAST(date '2026-06-30' - o.event_date AS INTEGER) AS age, o.amount, o.model_code, o.payment,
       v.exterior, v.interior
FROM car_orders o JOIN veh v ON v.plate = o.plate
WHERE o.status IN ('ordered', 'settled', 'allocated', 'registered', 'approved', 'delivered')
  AND date '2026-06-30' - o.event_date BETWEEN 0 AND 365
UNION ALL
SELECT l.row_id, 'service', l.plate, v.phone_key, l.dealer, l.dept, l.event_date,
       CAST(date '2026-06-30' - l.event_date AS INTEGER), lv.amount, v.model_code, NULL, v.exterior, v.interior
FROM lines l JOIN veh v ON v.plate = l.plate LEFT JOIN lv ON lv.plate = l.plate
