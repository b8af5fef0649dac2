-- Day and tag keys present in both feeds, with each feed's spend.
WITH vk AS (
    SELECT campaign_date, utm_source, utm_medium, utm_campaign, sum(daily_spent)::BIGINT AS vk_cost
    FROM vk_ads WHERE utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL
    GROUP BY 1, 2, 3, 4
), ya AS (
    SELECT campaign_date, utm_source, utm_medium, utm_campaign, sum(daily_spent)::BIGINT AS ya_cost
    FROM ya_ads WHERE utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT vk.campaign_date AS visit_date, vk.utm_source, vk.utm_medium, vk.utm_campaign, vk_cost, ya_cost
FROM vk JOIN ya USING (campaign_date, utm_source, utm_medium, utm_campaign)
