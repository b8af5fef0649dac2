-- Per lead: earliest paid visit of its visitor at or before the lead.
WITH pairs AS (
    SELECT l.lead_id, l.visitor_id, s.visit_date, s.source, s.medium, s.campaign, l.amount,
           row_number() OVER (PARTITION BY l.lead_id ORDER BY s.visit_date,
               s.source ASC NULLS LAST, s.medium ASC NULLS LAST, s.campaign ASC NULLS LAST) AS rn
    FROM leads AS l JOIN sessions AS s
      ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
    WHERE s.medium IS NOT NULL AND s.medium <> 'organic'
)
SELECT lead_id, visitor_id, visit_date, source AS utm_source, medium AS utm_medium,
       campaign AS utm_campaign, amount
FROM pairs WHERE rn = 1
