-- States of each lead with their validity: one version per stamp, equal
-- neighbours merged, deleted spells left out.
WITH version AS (
    SELECT DISTINCT ON (lead_id, stamp) *
    FROM (SELECT lead_id, updated_at AS stamp, 0 AS is_change, NULL::BIGINT AS change_id, '' AS op, visitor_id,
                 created_at, amount, closing_reason, status_id, learning_format FROM leads
          UNION ALL
          SELECT lead_id, changed_at, 1, change_id, coalesce(op, ''), visitor_id,
                 created_at, amount, closing_reason, status_id, learning_format FROM lead_changes)
    ORDER BY lead_id, stamp, is_change DESC, change_id DESC NULLS LAST
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY stamp)
            - row_number() OVER (PARTITION BY lead_id, op = 'd', visitor_id, created_at, amount, closing_reason,
                                              status_id, learning_format ORDER BY stamp) AS island,
           lead(stamp) OVER (PARTITION BY lead_id ORDER BY stamp) AS until
    FROM version
)
SELECT lead_id, min(stamp) AS valid_from, arg_max_null(until, stamp) AS valid_to,
       visitor_id, created_at, amount, closing_reason, status_id, learning_format
FROM numbered WHERE op <> 'd'
GROUP BY island, lead_id, visitor_id, created_at, amount, closing_reason, status_id, learning_format
