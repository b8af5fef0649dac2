-- Rows, distinct rows and exact repeats per visit day.
SELECT CAST(visit_date AS DATE) AS visit_date, count(*)::BIGINT AS total_rows,
       count(DISTINCT (visitor_id, visit_date, landing_page, source, medium, campaign, content, loaded_at))::BIGINT AS distinct_rows,
       (count(*) - count(DISTINCT (visitor_id, visit_date, landing_page, source, medium, campaign, content, loaded_at)))::BIGINT AS repeated_rows
FROM sessions GROUP BY 1
