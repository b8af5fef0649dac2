-- Sales, revenue and mean deal per creation month and learning format.
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, learning_format,
       count(*)::BIGINT AS sales, sum(coalesce(amount, 0))::BIGINT AS revenue, avg(amount)::DOUBLE AS avg_amount
FROM leads WHERE status_id = 142 OR closing_reason = 'Успешная продажа'
GROUP BY 1, 2
