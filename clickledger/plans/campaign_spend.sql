-- All-time spend per source and campaign within each feed, distinct union.
WITH spend AS (
    SELECT utm_source, utm_campaign, sum(daily_spent)::BIGINT AS daily_spent FROM ya_ads GROUP BY 1, 2
    UNION
    SELECT utm_source, utm_campaign, sum(daily_spent)::BIGINT AS daily_spent FROM vk_ads GROUP BY 1, 2
)
SELECT * FROM spend
