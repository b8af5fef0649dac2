-- Rows loaded more than 24 hours after the visit and the largest delay per day.
SELECT CAST(visit_date AS DATE) AS visit_date, count(*)::BIGINT AS total_rows,
       (count(*) FILTER (WHERE loaded_at > visit_date + INTERVAL 24 HOUR))::BIGINT AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(visit_date)) / 3600000000.0 AS max_delay_hours
FROM sessions WHERE visit_date IS NOT NULL GROUP BY 1
