-- Place of each holder's heat code from hottest (1) to coldest (12).
SELECT person_id, tag_value AS heat,
       CAST(CASE tag_value
            WHEN 'EHVH' THEN 1 WHEN 'EMVH' THEN 2 WHEN 'EHVM' THEN 3 WHEN 'EMVM' THEN 4
            WHEN 'ELVH' THEN 5 WHEN 'ELVM' THEN 6 WHEN 'EHVL' THEN 7 WHEN 'EMVL' THEN 8
            WHEN 'ELVL' THEN 9 WHEN 'EHVN' THEN 10 WHEN 'EMVN' THEN 11 WHEN 'ELVN' THEN 12 END AS INTEGER) AS rank
FROM ({preorder_heat}) h
