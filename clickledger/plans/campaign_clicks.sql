-- All visits per source and campaign.
SELECT source AS utm_source, campaign AS utm_campaign, count(*)::BIGINT AS count_click
FROM sessions GROUP BY 1, 2
