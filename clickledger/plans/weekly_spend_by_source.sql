-- Attributed spend per seven-day block of the year and source.
WITH mart AS (
{campaign_mart}
)
SELECT lpad(CAST((dayofyear(visit_date) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS weekpart,
       sum(total_cost)::BIGINT AS total_cost, utm_source
FROM mart
GROUP BY 1, 3
HAVING sum(total_cost) > 0
