-- Cost per visitor, lead and purchase and ROI per source.
WITH mart AS (
{campaign_mart}
)
SELECT utm_source,
       CASE WHEN (sum(visitors_count)) = 0 OR (sum(visitors_count)) IS NULL THEN NULL ELSE (CASE WHEN ((sum(coalesce(total_cost, 0))) < 0) <> ((sum(visitors_count)) < 0) THEN -1 ELSE 1 END) * ((200 * abs(sum(coalesce(total_cost, 0))) + abs(sum(visitors_count))) // (2 * abs(sum(visitors_count))))::DOUBLE / 100 END AS cpu,
       CASE WHEN (sum(leads_count)) = 0 OR (sum(leads_count)) IS NULL THEN NULL ELSE (CASE WHEN ((sum(coalesce(total_cost, 0))) < 0) <> ((sum(leads_count)) < 0) THEN -1 ELSE 1 END) * ((200 * abs(sum(coalesce(total_cost, 0))) + abs(sum(leads_count))) // (2 * abs(sum(leads_count))))::DOUBLE / 100 END AS cpl,
       CASE WHEN (sum(purchases_count)) = 0 OR (sum(purchases_count)) IS NULL THEN NULL ELSE (CASE WHEN ((sum(coalesce(total_cost, 0))) < 0) <> ((sum(purchases_count)) < 0) THEN -1 ELSE 1 END) * ((200 * abs(sum(coalesce(total_cost, 0))) + abs(sum(purchases_count))) // (2 * abs(sum(purchases_count))))::DOUBLE / 100 END AS cppu,
       CASE WHEN (sum(coalesce(total_cost, 0))) = 0 OR (sum(coalesce(total_cost, 0))) IS NULL THEN NULL ELSE (CASE WHEN ((100 * (sum(coalesce(revenue, 0)) - sum(coalesce(total_cost, 0)))) < 0) <> ((sum(coalesce(total_cost, 0))) < 0) THEN -1 ELSE 1 END) * ((200 * abs(100 * (sum(coalesce(revenue, 0)) - sum(coalesce(total_cost, 0)))) + abs(sum(coalesce(total_cost, 0)))) // (2 * abs(sum(coalesce(total_cost, 0)))))::DOUBLE / 100 END AS roi
FROM mart GROUP BY utm_source HAVING sum(total_cost) > 0
