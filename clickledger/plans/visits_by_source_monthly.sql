-- Visits per source and calendar month.
SELECT source, count(*)::BIGINT AS visits_count, CAST(date_trunc('month', visit_date) AS DATE) AS visit_date
FROM sessions GROUP BY 1, 3
