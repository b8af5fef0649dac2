-- Leads without a paid visit of their visitor at or before them, with the reason.
SELECT l.lead_id, l.visitor_id, l.created_at,
       CASE WHEN l.visitor_id IS NULL THEN 'no_visitor'
            WHEN NOT EXISTS (SELECT 1 FROM sessions AS s WHERE s.visitor_id = l.visitor_id) THEN 'no_visits'
            ELSE 'no_paid_visit_before' END AS reason
FROM leads AS l
WHERE NOT EXISTS (
    SELECT 1 FROM sessions AS s
    WHERE s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
      AND s.medium IS NOT NULL AND s.medium <> 'organic')
