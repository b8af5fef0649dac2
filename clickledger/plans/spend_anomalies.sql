-- Campaign days whose spend is more than three population standard deviations
-- from the mean of the previous fourteen days (zero-filled daily series).
WITH stacked AS (
    SELECT utm_source, utm_campaign, campaign_date, daily_spent FROM vk_ads
    UNION ALL
    SELECT utm_source, utm_campaign, campaign_date, daily_spent FROM ya_ads
), daily AS (
    SELECT utm_source, utm_campaign, campaign_date, sum(daily_spent) AS s FROM stacked GROUP BY 1, 2, 3
), span AS (
    SELECT utm_source, utm_campaign, min(campaign_date) AS lo, max(campaign_date) AS hi FROM daily GROUP BY 1, 2
), days AS (
    SELECT utm_source, utm_campaign, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span
), series AS (
    SELECT days.utm_source, days.utm_campaign, days.d, coalesce(daily.s, 0) AS spend
    FROM days LEFT JOIN daily
      ON daily.utm_source IS NOT DISTINCT FROM days.utm_source
     AND daily.utm_campaign IS NOT DISTINCT FROM days.utm_campaign
     AND daily.campaign_date = days.d
), stats AS (
    SELECT *, count(*) OVER w AS n, avg(spend) OVER w AS m, stddev_pop(spend) OVER w AS sd
    FROM series
    WINDOW w AS (PARTITION BY utm_source, utm_campaign ORDER BY d ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT utm_source, utm_campaign, d AS visit_date, spend::BIGINT AS spend, m AS baseline_mean,
       CASE WHEN sd <> 0 THEN (spend - m) / sd END AS z_score
FROM stats
WHERE n = 14 AND ((sd <> 0 AND abs((spend - m) / sd) > 3) OR (sd = 0 AND spend <> m))
