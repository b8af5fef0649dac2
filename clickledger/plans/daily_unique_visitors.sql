-- Distinct visitors per calendar day.
SELECT CAST(visit_date AS DATE) AS visit_date, count(DISTINCT visitor_id)::BIGINT AS visitors_count
FROM sessions GROUP BY 1
