-- Consecutive status changes per lead counted per (from, to) pair.
WITH dedup AS (
    SELECT lead_id, op, changed_at, visitor_id, created_at, amount, closing_reason, status_id, learning_format,
           min(change_id) AS change_id
    FROM lead_changes GROUP BY ALL
), seq AS (
    SELECT lead_id, lag(status_id) OVER (PARTITION BY lead_id ORDER BY changed_at, change_id) AS from_status,
           status_id AS to_status
    FROM dedup WHERE op <> 'd' AND status_id IS NOT NULL
)
SELECT from_status, to_status, count(*)::BIGINT AS transitions, count(DISTINCT lead_id)::BIGINT AS leads
FROM seq WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY 1, 2
