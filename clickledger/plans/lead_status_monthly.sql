-- Leads and summed amounts per creation month and status.
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, status_id,
       count(*)::BIGINT AS leads, sum(amount)::BIGINT AS amount_total
FROM leads GROUP BY 1, 2
