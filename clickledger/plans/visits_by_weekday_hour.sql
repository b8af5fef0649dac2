-- Visits and distinct visitors by ISO weekday and hour of the stored time.
SELECT isodow(visit_date)::INTEGER AS weekday, hour(visit_date)::INTEGER AS hour,
       count(*)::BIGINT AS visits_count, count(DISTINCT visitor_id)::BIGINT AS visitors_count
FROM sessions WHERE visit_date IS NOT NULL GROUP BY 1, 2
