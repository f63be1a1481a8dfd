-- Per campaign: customers reached, and those with a test drive or valid car order 0 to 90 days after taking part.
WITH part AS (
    SELECT phone_key, campaign, CAST(event_ts AS DATE) AS d, 'offline' AS kind FROM crm_contacts
    WHERE source = 'lead' AND campaign IS NOT NULL AND phone_key IS NOT NULL AND event_ts IS NOT NULL
    UNION
    SELECT w.phone_key, m.tag_name, CAST(m.tagged_at AS DATE), 'online'
    FROM messenger_tags m JOIN web_accounts w ON w.messenger_id = m.messenger_id
    WHERE (m.tag_name IN (SELECT activity FROM activities) OR contains(m.tag_name, '活動'))
      AND w.phone_key IS NOT NULL AND m.tagged_at IS NOT NULL
),
done AS (
    SELECT phone_key, CAST(event_ts AS DATE) AS d, 'drive' AS what FROM crm_contacts WHERE source = 'test_drive'
    UNION
    SELECT v.phone_key, o.event_date, 'order' FROM car_orders o JOIN vehicles v ON v.plate = o.plate
    WHERE o.status IN ('ordered', 'settled', 'allocated', 'registered', 'approved', 'delivered')
)
SELECT p.campaign, count(DISTINCT p.phone_key) AS reached,
       count(DISTINCT p.phone_key) FILTER (p.kind = 'offline') AS offline,
       count(DISTINCT p.phone_key) FILTER (p.kind = 'online') AS online,
       count(DISTINCT p.phone_key) FILTER (x.what = 'drive') AS test_drives,
       count(DISTINCT p.phone_key) FILTER (x.what = 'order') AS orders
FROM part p LEFT JOIN done x ON x.phone_key = p.phone_key AND x.d - p.d BETWEEN 0 AND 90
GROUP BY p.campaign
