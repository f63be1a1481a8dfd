-- Most frequent participation type per person and horizon, ties to the smaller type.
SELECT person_id, tag_name, tag_value
FROM (
    SELECT o.person_id, 'campaign_' || x.h || '.top_type' AS tag_name, x.type AS tag_value,
           row_number() OVER (PARTITION BY o.person_id, x.h ORDER BY x.n DESC, x.type) AS rn
    FROM (
        SELECT p.phone_key, w.h, p.type, count(*) AS n
        FROM ({_participations}) p
        JOIN (VALUES ('90d', 90), ('180d', 180), ('365d', 365)) AS w(h, days) ON p.age <= w.days
        GROUP BY p.phone_key, w.h, p.type
    ) x
    JOIN ({_owners}) o USING (phone_key)
) ranked
WHERE rn = 1
