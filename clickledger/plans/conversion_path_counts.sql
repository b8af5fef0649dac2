-- Leads, purchases and revenue per source path.
WITH v AS (SELECT DISTINCT * FROM sessions WHERE visit_date IS NOT NULL),
seq AS (
    SELECT l.lead_id, coalesce(v.source, '(none)') AS src,
           row_number() OVER (PARTITION BY l.lead_id ORDER BY v.visit_date,
               v.source ASC NULLS LAST, v.medium ASC NULLS LAST, v.campaign ASC NULLS LAST) AS i
    FROM v JOIN leads AS l ON v.visitor_id = l.visitor_id AND v.visit_date <= l.created_at
), marked AS (
    SELECT *, lag(src) OVER (PARTITION BY lead_id ORDER BY i) AS prev FROM seq
), paths AS (
    SELECT lead_id, list(src ORDER BY i) FILTER (WHERE prev IS NULL OR prev <> src) AS path,
           max(i)::INTEGER AS touches
    FROM marked GROUP BY 1
)
SELECT p.path, count(*)::BIGINT AS leads,
       (count(*) FILTER (WHERE l.status_id = 142 OR l.closing_reason = 'Успешная продажа'))::BIGINT AS purchases,
       sum(coalesce(l.amount, 0))::BIGINT AS revenue
FROM paths AS p JOIN leads AS l USING (lead_id) GROUP BY 1
