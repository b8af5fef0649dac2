-- Clicks next to all-time spend per campaign present on both sides.
WITH spend AS (
    SELECT utm_source, utm_campaign, sum(daily_spent)::BIGINT AS daily_spent FROM ya_ads GROUP BY 1, 2
    UNION
    SELECT utm_source, utm_campaign, sum(daily_spent)::BIGINT AS daily_spent FROM vk_ads GROUP BY 1, 2
)
, clicks AS (
    SELECT source AS utm_source, campaign AS utm_campaign, count(*) AS count_click FROM sessions GROUP BY 1, 2
)
SELECT s.utm_source, s.utm_campaign, s.daily_spent, c.count_click::BIGINT AS count_click
FROM clicks AS c JOIN spend AS s ON c.utm_campaign = s.utm_campaign AND c.utm_source = s.utm_source
