-- Runs of a visitor's page views in which no view comes more than 30 minutes after the one before.
WITH views AS (
    SELECT visitor_id, viewed_at, lag(viewed_at) OVER w AS previous
    FROM page_views WHERE visitor_id IS NOT NULL AND viewed_at IS NOT NULL
    WINDOW w AS (PARTITION BY visitor_id ORDER BY viewed_at)
),
numbered AS (
    SELECT visitor_id, viewed_at,
           sum(CASE WHEN viewed_at - previous > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY visitor_id ORDER BY viewed_at) AS session
    FROM views
),
keys AS (SELECT visitor_id, min(phone_key) AS phone_key FROM visitor_keys GROUP BY visitor_id)
SELECT s.visitor_id, min(viewed_at) AS started_at, max(viewed_at) AS ended_at, count(*) AS views,
       any_value(k.phone_key) AS phone_key
FROM numbered s LEFT JOIN keys k ON k.visitor_id = s.visitor_id
GROUP BY s.visitor_id, session
