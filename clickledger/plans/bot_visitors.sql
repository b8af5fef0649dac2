-- Visitor ids with more than 50 rows on some visit day.
WITH per_day AS (
    SELECT visitor_id, CAST(visit_date AS DATE) AS d, count(*) AS n
    FROM sessions WHERE visit_date IS NOT NULL GROUP BY 1, 2
), busiest AS (
    SELECT visitor_id, d, n, row_number() OVER (PARTITION BY visitor_id ORDER BY n DESC, d) AS rn FROM per_day
)
SELECT b.visitor_id, b.d AS busiest_day, b.n::BIGINT AS max_daily_visits,
       (SELECT count(*) FROM sessions AS s WHERE s.visitor_id = b.visitor_id)::BIGINT AS total_visits
FROM busiest AS b WHERE rn = 1 AND n > 50
