-- Contacts of the trailing year with a phone key, conformed.
SELECT row_id, phone_key, source,
       CASE WHEN source IN ('lead', 'test_drive') THEN 'new car' WHEN source = 'case' THEN 'support' END AS type,
       CASE WHEN source = 'lead' THEN 'lead' WHEN source = 'test_drive' THEN 'test drive'
            WHEN source = 'case' THEN category END AS item,
       CASE WHEN source <> 'case' THEN dealer END AS dealer,
       CASE WHEN source <> 'case' THEN dept END AS dept,
       model_code,
       CASE WHEN source = 'lead' THEN channel END AS channel,
       CASE WHEN source = 'case' THEN category END AS category,
       CAST(event_ts AS DATE) AS event_date,
       CAST(date '2026-06-30' - CAST(event_ts AS DATE) AS INTEGER) AS age
FROM crm_contacts
WHERE phone_key IS NOT NULL AND date '2026-06-30' - CAST(event_ts AS DATE) BETWEEN 0 AND 365
