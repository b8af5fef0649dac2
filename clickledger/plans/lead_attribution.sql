-- Per lead: latest paid visit of its visitor at or before the lead, plus one
-- row for the latest paid visit that precedes no lead.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
pairs AS (
    SELECT p.visitor_id, p.visit_date, p.source, p.medium, p.campaign,
           l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id,
           row_number() OVER (PARTITION BY l.lead_id ORDER BY p.visit_date DESC,
               p.source ASC NULLS LAST, p.medium ASC NULLS LAST, p.campaign ASC NULLS LAST) AS rn
    FROM paid AS p JOIN leads AS l
      ON p.visitor_id = l.visitor_id AND p.visit_date <= l.created_at
),
unpaired AS (
    SELECT p.visitor_id, p.visit_date, p.source, p.medium, p.campaign
    FROM paid AS p
    WHERE NOT EXISTS (SELECT 1 FROM leads AS l
                      WHERE l.visitor_id = p.visitor_id AND p.visit_date <= l.created_at)
    ORDER BY p.visit_date DESC NULLS FIRST, p.source ASC NULLS LAST, p.medium ASC NULLS LAST,
             p.campaign ASC NULLS LAST, p.visitor_id
    LIMIT 1
)
SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
       lead_id, created_at, amount, closing_reason, status_id
FROM pairs WHERE rn = 1
UNION ALL
SELECT visitor_id, visit_date, source, medium, campaign,
       NULL::VARCHAR, NULL::TIMESTAMP, NULL::BIGINT, NULL::VARCHAR, NULL::INTEGER
FROM unpaired
