-- Distinct workshop lines of the last 365 days.
SELECT DISTINCT * FROM workshop_lines WHERE date '2026-06-30' - event_date BETWEEN 0 AND 365
