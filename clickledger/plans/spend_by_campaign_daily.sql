-- Platform-side spend per feed, campaign id and day.
SELECT 'vk' AS feed, campaign_id, campaign_date, sum(daily_spent)::BIGINT AS spend,
       count(DISTINCT ad_id)::BIGINT AS ads, count(DISTINCT campaign_name)::BIGINT AS campaign_names
FROM vk_ads GROUP BY 2, 3
UNION ALL
SELECT 'ya', campaign_id, campaign_date, sum(daily_spent)::BIGINT,
       count(DISTINCT ad_id)::BIGINT, count(DISTINCT campaign_name)::BIGINT
FROM ya_ads GROUP BY 2, 3
