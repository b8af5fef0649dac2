-- Funnel groups with spend of both feeds summed together; unmatched spend keeps its own row.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
win AS (
    SELECT * FROM (
        SELECT visitor_id, visit_date, source, medium, campaign,
               row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date DESC NULLS FIRST,
                   source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST) AS rn
        FROM paid) WHERE rn = 1
),
cand AS (
    SELECT w.visitor_id, l.lead_id, l.created_at, l.closing_reason, l.status_id, l.amount,
           row_number() OVER (PARTITION BY w.visitor_id ORDER BY l.created_at, l.lead_id) AS rn
    FROM win AS w JOIN leads AS l ON l.visitor_id = w.visitor_id AND l.created_at >= w.visit_date
),
by_visitor AS (
    SELECT w.visitor_id, w.source AS utm_source, w.medium AS utm_medium, w.campaign AS utm_campaign,
           c.lead_id, c.created_at, c.closing_reason, c.status_id,
           CAST(w.visit_date AS DATE) AS visit_date, coalesce(c.amount, 0)::BIGINT AS amount
    FROM win AS w LEFT JOIN cand AS c ON c.visitor_id = w.visitor_id AND c.rn = 1
),
funnel AS (
    SELECT utm_source, utm_medium, utm_campaign, visit_date,
           count(*)::BIGINT AS visitors_count,
           count(lead_id)::BIGINT AS leads_count,
           (count(*) FILTER (WHERE closing_reason = 'Успешная продажа' OR status_id = 142))::BIGINT AS purchases_count,
           sum(amount)::BIGINT AS revenue
    FROM by_visitor
    GROUP BY utm_source, utm_medium, utm_campaign, visit_date
),
spend AS (
    SELECT campaign_date AS visit_date, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS total_cost
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
    GROUP BY 1, 2, 3, 4
)
SELECT CASE WHEN f.visitors_count IS NOT NULL THEN f.utm_source ELSE s.utm_source END AS utm_source,
       CASE WHEN f.visitors_count IS NOT NULL THEN f.utm_medium ELSE s.utm_medium END AS utm_medium,
       CASE WHEN f.visitors_count IS NOT NULL THEN f.utm_campaign ELSE s.utm_campaign END AS utm_campaign,
       CASE WHEN f.visitors_count IS NOT NULL THEN f.visit_date ELSE s.visit_date END AS visit_date,
       coalesce(f.visitors_count, 0)::BIGINT AS visitors_count,
       s.total_cost::BIGINT AS total_cost,
       coalesce(f.leads_count, 0)::BIGINT AS leads_count,
       coalesce(f.purchases_count, 0)::BIGINT AS purchases_count,
       coalesce(f.revenue, 0)::BIGINT AS revenue
FROM funnel AS f FULL JOIN spend AS s
  ON f.visit_date = s.visit_date AND f.utm_source = s.utm_source
 AND f.utm_medium = s.utm_medium AND f.utm_campaign = s.utm_campaign
