-- Every (touch, lead) pair weighted 2^(-days/7) and normalised per lead, summed per campaign.
WITH touch AS (
    SELECT DISTINCT * FROM sessions
    WHERE visit_date IS NOT NULL AND medium IS NOT NULL AND medium <> 'organic'
), pairs AS (
    SELECT l.lead_id, coalesce(l.amount, 0) AS amount, t.source, t.medium, t.campaign,
           pow(2.0, -(epoch_us(l.created_at) - epoch_us(t.visit_date)) / (7 * 86400000000.0)) AS w
    FROM touch AS t JOIN leads AS l ON t.visitor_id = l.visitor_id AND t.visit_date <= l.created_at
), credited AS (
    SELECT *, w / sum(w) OVER (PARTITION BY lead_id) AS c FROM pairs
)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
       sum(c)::DOUBLE AS lead_credit, sum(c * amount)::DOUBLE AS revenue_credit
FROM credited GROUP BY 1, 2, 3
