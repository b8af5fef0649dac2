-- Spend per feed, day and tags.
SELECT campaign_date AS visit_date, utm_source, utm_medium, utm_campaign, sum(daily_spent)::BIGINT AS total_cost
FROM (SELECT 1 AS feed, * FROM vk_ads UNION ALL SELECT 2 AS feed, * FROM ya_ads)
GROUP BY feed, campaign_date, utm_source, utm_medium, utm_campaign
