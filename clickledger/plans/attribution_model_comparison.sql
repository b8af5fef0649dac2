-- Leads per source under last touch, first touch and linear shares.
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
, per AS (
    SELECT source, sum(CASE WHEN j = 1 THEN 1 ELSE 0 END) AS last_click_leads,
           sum(CASE WHEN i = 1 THEN 1 ELSE 0 END) AS first_click_leads, sum(1.0 / k) AS linear_leads
    FROM pairs GROUP BY 1
)
SELECT source AS utm_source, last_click_leads::BIGINT AS last_click_leads,
       first_click_leads::BIGINT AS first_click_leads, linear_leads::DOUBLE AS linear_leads
FROM per
