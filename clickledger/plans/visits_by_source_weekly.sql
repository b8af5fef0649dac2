-- Visits per source and Monday-based week.
SELECT source, count(*)::BIGINT AS visits_count, CAST(date_trunc('week', visit_date) AS DATE) AS visit_date
FROM sessions GROUP BY 1, 3
