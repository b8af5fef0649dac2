-- Distinct visitors per day and over the trailing seven days.
WITH vd AS (
    SELECT DISTINCT visitor_id, CAST(visit_date AS DATE) AS d FROM sessions WHERE visit_date IS NOT NULL
), days AS (SELECT DISTINCT d FROM vd)
SELECT days.d AS visit_date,
       (SELECT count(DISTINCT visitor_id) FROM vd WHERE vd.d = days.d)::BIGINT AS visitors_1d,
       (SELECT count(DISTINCT visitor_id) FROM vd WHERE vd.d BETWEEN days.d - 6 AND days.d)::BIGINT AS visitors_7d
FROM days
