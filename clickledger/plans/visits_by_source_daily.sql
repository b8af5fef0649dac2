-- Visits per source and calendar day.
SELECT source, count(*)::BIGINT AS visits_count, CAST(visit_date AS DATE) AS visit_date
FROM sessions GROUP BY 1, 3
