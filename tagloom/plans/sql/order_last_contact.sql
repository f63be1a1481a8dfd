-- Every valid car order with its phone key's latest contact on or before its date.
WITH veh AS (
    SELECT DISTINCT plate, phone_key FROM vehicles WHERE plate IS NOT NULL AND phone_key IS NOT NULL
),
orders AS (
    SELECT row_number() OVER () AS n, o.row_id, v.phone_key, o.event_date
    FROM car_orders o LEFT JOIN veh v ON v.plate = o.plate
    WHERE o.status IN ('ordered', 'settled', 'allocated', 'registered', 'approved', 'delivered')
      AND o.event_date IS NOT NULL
),
contacts AS (
    SELECT row_id AS contact_id, phone_key, source, channel, campaign, CAST(event_ts AS DATE) AS day,
           list_position(['lead', 'test_drive', 'case'], source) AS place
    FROM crm_contacts WHERE source IN ('lead', 'test_drive', 'case')
),
ranked AS (
    SELECT o.*, c.* EXCLUDE (phone_key),
           row_number() OVER (PARTITION BY o.n ORDER BY c.day DESC NULLS LAST, c.place, c.contact_id) AS rank
    FROM orders o LEFT JOIN contacts c ON c.phone_key = o.phone_key AND c.day <= o.event_date
)
SELECT row_id, phone_key, event_date, contact_id, source, channel, campaign,
       CAST(event_date - day AS INTEGER) AS days_before
FROM ranked WHERE rank = 1
