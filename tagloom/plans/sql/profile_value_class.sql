-- Value class from mean ticket m/f against f.
WITH av AS ({annual_value}),
t AS (SELECT person_id, f, m / f AS ticket, CASE WHEN f <= 1 THEN 0 WHEN f <= 3 THEN 1 ELSE 2 END AS c
      FROM av WHERE f > 0)
SELECT person_id, 'grade.value_class' AS tag_name,
       CASE WHEN ticket = 0 THEN ['O1', 'O2', 'O3'][c + 1]
            WHEN ticket <= 6000 THEN ['E', 'D2', 'C3'][c + 1]
            WHEN ticket <= 10000 THEN ['D1', 'C2', 'B2'][c + 1]
            ELSE ['C1', 'B1', 'A'][c + 1] END AS tag_value
FROM t WHERE ticket >= 0
