-- Running spend, revenue and payback per source by day.
WITH mart AS (
{campaign_mart}
)
, daily AS (
    SELECT utm_source, visit_date, sum(coalesce(total_cost, 0)) AS c, sum(coalesce(revenue, 0)) AS r
    FROM mart WHERE visit_date IS NOT NULL GROUP BY 1, 2
)
SELECT utm_source, visit_date,
       (sum(c) OVER w)::BIGINT AS cum_cost,
       (sum(r) OVER w)::BIGINT AS cum_revenue,
       (sum(r) OVER w - sum(c) OVER w)::BIGINT AS cum_payback
FROM daily
WINDOW w AS (PARTITION BY utm_source ORDER BY visit_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
