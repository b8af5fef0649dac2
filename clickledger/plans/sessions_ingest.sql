-- Valid visit rows, each distinct row once, with the visit day.
SELECT DISTINCT *, CAST(visit_date AS DATE) AS visit_day
FROM sessions
WHERE visit_date IS NOT NULL AND visit_date >= TIMESTAMP '2000-01-01 00:00:00' AND visit_date <= loaded_at
