-- Distinct visitors per day split into first-time and returning.
WITH vd AS (
    SELECT DISTINCT visitor_id, CAST(visit_date AS DATE) AS d FROM sessions WHERE visit_date IS NOT NULL
), first AS (
    SELECT visitor_id, min(d) AS f FROM vd GROUP BY 1
)
SELECT vd.d AS visit_date, count(*)::BIGINT AS visitors,
       (count(*) FILTER (WHERE vd.d = first.f))::BIGINT AS new_visitors,
       (count(*) FILTER (WHERE vd.d <> first.f))::BIGINT AS returning_visitors
FROM vd JOIN first USING (visitor_id) GROUP BY 1
