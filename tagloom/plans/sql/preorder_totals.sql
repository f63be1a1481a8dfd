-- Units ordered, distinct buyers and distinct holders.
WITH n AS ({preorder_net_units})
SELECT CAST(coalesce(sum(ordered), 0) AS BIGINT) AS units,
       count(DISTINCT phone) AS buyers,
       count(DISTINCT CASE WHEN net > 0 THEN phone END) AS holders
FROM n
