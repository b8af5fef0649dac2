-- Visits per source and day, counting rows loaded at most 14 days after the visit.
SELECT source, CAST(visit_date AS DATE) AS visit_date, count(*)::BIGINT AS visits_count
FROM sessions
WHERE visit_date IS NOT NULL AND loaded_at <= visit_date + INTERVAL 14 DAY
GROUP BY 1, 2
