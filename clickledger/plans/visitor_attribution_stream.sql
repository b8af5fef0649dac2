-- The streamed per-visitor attribution equals the batch one.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
win AS (
    SELECT * FROM (
        SELECT visitor_id, visit_date, source, medium, campaign,
               row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date DESC NULLS FIRST,
                   source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST) AS rn
        FROM paid) WHERE rn = 1
),
cand AS (
    SELECT w.visitor_id, l.lead_id, l.created_at, l.closing_reason, l.status_id, l.amount,
           row_number() OVER (PARTITION BY w.visitor_id ORDER BY l.created_at, l.lead_id) AS rn
    FROM win AS w JOIN leads AS l ON l.visitor_id = w.visitor_id AND l.created_at >= w.visit_date
),
by_visitor AS (
    SELECT w.visitor_id, w.source AS utm_source, w.medium AS utm_medium, w.campaign AS utm_campaign,
           c.lead_id, c.created_at, c.closing_reason, c.status_id,
           CAST(w.visit_date AS DATE) AS visit_date, coalesce(c.amount, 0)::BIGINT AS amount
    FROM win AS w LEFT JOIN cand AS c ON c.visitor_id = w.visitor_id AND c.rn = 1
)
SELECT * FROM by_visitor
