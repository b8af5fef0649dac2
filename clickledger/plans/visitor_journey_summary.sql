-- One profile row per visitor id.
WITH v AS (
    SELECT visitor_id, min(visit_date) AS first_visit, max(visit_date) AS last_visit, count(*) AS visits,
           count(*) FILTER (WHERE medium IS NOT NULL AND medium <> 'organic') AS paid_visits,
           count(DISTINCT source) AS sources
    FROM sessions GROUP BY 1
), l AS (
    SELECT visitor_id, count(*) AS leads, min(created_at) AS first_lead_at FROM leads GROUP BY 1
)
SELECT v.visitor_id, first_visit, last_visit, visits::BIGINT AS visits, paid_visits::BIGINT AS paid_visits,
       sources::BIGINT AS sources, coalesce(l.leads, 0)::BIGINT AS leads, l.first_lead_at
FROM v LEFT JOIN l ON l.visitor_id = v.visitor_id
