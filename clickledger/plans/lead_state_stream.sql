-- The streamed lead table equals the batch merge of snapshot and change feed.
-- (latest stamp wins; a change beats the snapshot on ties, then the larger change id; deletes remove the lead)
WITH versions AS (
    SELECT lead_id, visitor_id, created_at, amount, closing_reason, status_id, learning_format,
           updated_at AS stamp, 0 AS is_change, NULL::BIGINT AS change_id, NULL::VARCHAR AS op
    FROM leads
    UNION ALL
    SELECT lead_id, visitor_id, created_at, amount, closing_reason, status_id, learning_format,
           changed_at, 1, change_id, op
    FROM lead_changes
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY stamp DESC, is_change DESC,
                                 change_id DESC NULLS LAST) AS rn
    FROM versions
)
SELECT lead_id, visitor_id, created_at, amount, closing_reason, status_id, learning_format, stamp AS updated_at
FROM ranked WHERE rn = 1 AND (op IS NULL OR op <> 'd')
