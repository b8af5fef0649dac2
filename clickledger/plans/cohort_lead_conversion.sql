-- Weekly cohorts of first visits and the week of each visitor's first lead after it.
WITH first AS (
    SELECT visitor_id, min(visit_date) AS f FROM sessions WHERE visit_date IS NOT NULL GROUP BY 1
), cohorts AS (
    SELECT visitor_id, f, CAST(date_trunc('week', f) AS DATE) AS cohort_week FROM first
), first_lead AS (
    SELECT c.visitor_id, c.cohort_week, min(l.created_at) AS fl
    FROM cohorts AS c JOIN leads AS l ON l.visitor_id = c.visitor_id AND l.created_at >= c.f
    GROUP BY 1, 2
), sizes AS (SELECT cohort_week, count(*) AS n FROM cohorts GROUP BY 1)
SELECT fl.cohort_week, ((CAST(fl.fl AS DATE) - fl.cohort_week) // 7)::INTEGER AS weeks_since,
       s.n::BIGINT AS cohort_size, count(*)::BIGINT AS converted
FROM first_lead AS fl JOIN sizes AS s USING (cohort_week)
GROUP BY 1, 2, 3
