-- Per source: leads it closed as last touch and leads it assisted.
WITH touch AS (
    SELECT DISTINCT * FROM sessions
    WHERE visit_date IS NOT NULL AND medium IS NOT NULL AND medium <> 'organic'
), pairs AS (
    SELECT l.lead_id, coalesce(l.amount, 0) AS amount, t.source, t.medium, t.campaign,
           count(*) OVER (PARTITION BY l.lead_id) AS k,
           row_number() OVER (PARTITION BY l.lead_id ORDER BY t.visit_date,
               t.source ASC NULLS LAST, t.medium ASC NULLS LAST, t.campaign ASC NULLS LAST) AS i,
           row_number() OVER (PARTITION BY l.lead_id ORDER BY t.visit_date DESC,
               t.source ASC NULLS LAST, t.medium ASC NULLS LAST, t.campaign ASC NULLS LAST) AS j
    FROM touch AS t JOIN leads AS l ON t.visitor_id = l.visitor_id AND t.visit_date <= l.created_at
)
, last AS (SELECT lead_id, source FROM pairs WHERE j = 1),
incid AS (SELECT DISTINCT lead_id, source FROM pairs),
per AS (
    SELECT i.source,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM last WHERE last.lead_id = i.lead_id AND last.source IS NOT DISTINCT FROM i.source)) AS closed,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM last WHERE last.lead_id = i.lead_id AND last.source IS NOT DISTINCT FROM i.source)) AS assisted
    FROM incid AS i GROUP BY 1
)
SELECT source AS utm_source, closed::BIGINT AS last_click_leads, assisted::BIGINT AS assisted_leads
FROM per WHERE closed > 0 OR assisted > 0
