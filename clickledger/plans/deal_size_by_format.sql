-- Mean, smallest and largest amount of status-142 leads per creation day and format.
SELECT strftime(created_at, '%Y-%m-%d') AS created_day, learning_format,
       avg(amount)::DOUBLE AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM leads WHERE status_id = 142
GROUP BY 1, 2
