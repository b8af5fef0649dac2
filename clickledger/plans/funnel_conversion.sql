-- Overall conversion over the campaign mart.
WITH mart AS (
{campaign_mart}
)
SELECT CASE WHEN (sum(visitors_count)) = 0 OR (sum(visitors_count)) IS NULL THEN NULL ELSE (CASE WHEN ((100 * sum(leads_count)) < 0) <> ((sum(visitors_count)) < 0) THEN -1 ELSE 1 END) * ((200 * abs(100 * sum(leads_count)) + abs(sum(visitors_count))) // (2 * abs(sum(visitors_count))))::DOUBLE / 100 END AS visitor_from_lead,
       CASE WHEN coalesce(sum(leads_count), 0) = 0 THEN 0.0
            ELSE CASE WHEN (sum(leads_count)) = 0 OR (sum(leads_count)) IS NULL THEN NULL ELSE (CASE WHEN ((100 * sum(purchases_count)) < 0) <> ((sum(leads_count)) < 0) THEN -1 ELSE 1 END) * ((200 * abs(100 * sum(purchases_count)) + abs(sum(leads_count))) // (2 * abs(sum(leads_count))))::DOUBLE / 100 END END AS lead_from_paid
FROM mart
HAVING sum(visitors_count) IS NOT NULL AND CASE WHEN (sum(visitors_count)) = 0 OR (sum(visitors_count)) IS NULL THEN NULL ELSE (CASE WHEN ((100 * sum(leads_count)) < 0) <> ((sum(visitors_count)) < 0) THEN -1 ELSE 1 END) * ((200 * abs(100 * sum(leads_count)) + abs(sum(visitors_count))) // (2 * abs(sum(visitors_count))))::DOUBLE / 100 END <> 0
