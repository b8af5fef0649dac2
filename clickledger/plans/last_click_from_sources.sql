-- Per visitor: latest visit from the main ad sources and the first lead after it.
WITH win AS (
    SELECT * FROM (
        SELECT visitor_id, visit_date, source, medium, campaign,
               row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date DESC NULLS FIRST,
                   source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST) AS rn
        FROM sessions WHERE source IN ('yandex', 'vk', 'telegram')) WHERE rn = 1
),
cand AS (
    SELECT w.visitor_id, l.lead_id, l.created_at,
           row_number() OVER (PARTITION BY w.visitor_id ORDER BY l.created_at, l.lead_id) AS rn
    FROM win AS w JOIN leads AS l ON l.visitor_id = w.visitor_id AND l.created_at >= w.visit_date
),
clicks AS (
    SELECT w.visitor_id, w.visit_date, w.source AS utm_source, c.lead_id, c.created_at
    FROM win AS w LEFT JOIN cand AS c ON c.visitor_id = w.visitor_id AND c.rn = 1
)
SELECT * FROM clicks
