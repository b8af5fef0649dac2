-- Every (touch, lead) pair with equal shares, summed per campaign.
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
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
       sum(1.0 / k)::DOUBLE AS lead_credit, sum(amount / k)::DOUBLE AS revenue_credit
FROM pairs GROUP BY 1, 2, 3
