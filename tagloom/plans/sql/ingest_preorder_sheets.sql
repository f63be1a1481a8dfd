-- Valid pre-order and cancellation sheet rows, values unchanged and repeats kept.
SELECT sheet, wave, phone, project, amount, status, submitted_at
FROM preorder_sheets
WHERE sheet IN ('order', 'cancel')
  AND regexp_full_match(phone, '[0-9]{10,10}')
  AND project IS NOT NULL
  AND amount IS NOT NULL AND amount > 0
  AND NOT (sheet = 'order' AND wave IS NULL)
