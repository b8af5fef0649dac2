-- Leads created per calendar day.
SELECT CAST(created_at AS DATE) AS created_date, count(*)::BIGINT AS leads_count
FROM leads GROUP BY 1
