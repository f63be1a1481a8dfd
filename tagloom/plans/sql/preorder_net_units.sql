-- Ordered, cancelled and net units per phone and project from paid orders and cancellations.
WITH o AS (
    SELECT phone, project, CAST(trunc(coalesce(sum(amount), 0) / 1000) AS BIGINT) AS ordered
    FROM preorder_sheets WHERE sheet = 'order' AND status = 'paid' AND phone IS NOT NULL
    GROUP BY phone, project
),
c AS (
    SELECT phone, project, sum(CAST(trunc(amount / 1000) AS BIGINT)) AS cancelled
    FROM preorder_sheets WHERE sheet = 'cancel' AND phone IS NOT NULL
    GROUP BY phone, project
)
SELECT o.phone, o.project, o.ordered, CAST(coalesce(c.cancelled, 0) AS BIGINT) AS cancelled,
       o.ordered - CAST(coalesce(c.cancelled, 0) AS BIGINT) AS net
FROM o LEFT JOIN c USING (phone, project)
