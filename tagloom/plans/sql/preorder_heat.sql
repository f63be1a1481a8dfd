-- Heat code per holder: E + engagement + V + activity level.
SELECT e.person_id, 'preorder.heat' AS tag_name,
       'E' || e.engagement || 'V' ||
       CASE WHEN s.score IS NULL THEN 'N' WHEN s.score > 10 THEN 'H' WHEN s.score > 5 THEN 'M' ELSE 'L' END AS tag_value
FROM ({preorder_engagement}) e LEFT JOIN ({preorder_activity_score}) s USING (person_id)
