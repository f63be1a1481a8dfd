-- Each typed phone of the pre-order sheets with the known phones at distance 0, or else at distance 1.
WITH typed AS (
    SELECT DISTINCT phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM preorder_sheets WHERE phone IS NOT NULL
),
known AS (SELECT DISTINCT phone AS number FROM phones WHERE phone IS NOT NULL),
near AS (
    SELECT t.phone, t.digits, k.number, levenshtein(t.digits, k.number) AS edits,
           min(levenshtein(t.digits, k.number)) OVER (PARTITION BY t.phone) AS best
    FROM typed t LEFT JOIN known k ON levenshtein(t.digits, k.number) <= 1
)
SELECT phone, any_value(digits) AS digits, CAST(min(edits) AS INTEGER) AS edits, count(number) AS candidates,
       CASE WHEN count(number) = 1 THEN min(number) END AS matched_phone
FROM near WHERE edits IS NULL OR edits = best
GROUP BY phone
