-- Transactions per horizon: 90d and 365d by age, latest as each vehicle's latest transaction.
SELECT t.*, w.h FROM ({_spend_tx}) t JOIN (VALUES ('90d', 90), ('365d', 365)) AS w(h, days) ON t.age <= w.days
UNION ALL
SELECT l.*, 'latest' FROM ({_spend_latest}) l
