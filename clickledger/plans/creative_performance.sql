-- Per creative: spend of both feeds, paid clicks, and the leads whose latest paid
-- visit at or before them came from it.
WITH paid AS (
    SELECT * FROM sessions WHERE medium <> 'organic'
), credited AS (
    SELECT DISTINCT ON (lead_id) lead_id, source, medium, campaign, content, amount, closing_reason, status_id
    FROM leads JOIN paid ON paid.visitor_id = leads.visitor_id AND visit_date <= created_at
    ORDER BY lead_id, visit_date DESC, source NULLS LAST, medium NULLS LAST, campaign NULLS LAST, content NULLS LAST
), item AS (
    SELECT source, medium, campaign, content, NULL AS spent, 1 AS click, 0 AS is_lead, 0 AS sold, 0 AS income FROM paid
    UNION ALL
    SELECT source, medium, campaign, content, NULL, 0, 1,
           (coalesce(status_id = 142, false) OR coalesce(closing_reason = 'Успешная продажа', false))::INT,
           coalesce(amount, 0) FROM credited
    UNION ALL
    SELECT utm_source, utm_medium, utm_campaign, utm_content, daily_spent, 0, 0, 0, 0 FROM vk_ads
    UNION ALL
    SELECT utm_source, utm_medium, utm_campaign, utm_content, daily_spent, 0, 0, 0, 0 FROM ya_ads
)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, content AS utm_content,
       sum(spent)::BIGINT AS spend, sum(click)::BIGINT AS clicks, sum(is_lead)::BIGINT AS leads,
       sum(sold)::BIGINT AS purchases, sum(income)::BIGINT AS revenue
FROM item GROUP BY ALL
