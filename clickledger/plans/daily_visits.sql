-- Visits with a visitor id per calendar day.
SELECT CAST(visit_date AS DATE) AS visit_date, count(visitor_id)::BIGINT AS visits_count
FROM sessions GROUP BY 1
