-- Campaign participations of the trailing year per phone key.
SELECT row_id, phone_key, campaign, 'offline' AS type, CAST(event_ts AS DATE) AS event_date,
       CAST(date '2026-06-30' - CAST(event_ts AS DATE) AS INTEGER) AS age
FROM crm_contacts
WHERE source = 'lead' AND phone_key IS NOT NULL AND campaign IS NOT NULL
  AND date '2026-06-30' - CAST(event_ts AS DATE) BETWEEN 0 AND 365
