-- Visits, visitors and last-paid-click leads per landing page path.
WITH s AS (
    SELECT *, regexp_replace(landing_page, '[?#].*$', '', 's') AS landing_path FROM sessions
),
pairs AS (
    SELECT l.lead_id, s.landing_path,
           row_number() OVER (PARTITION BY l.lead_id ORDER BY s.visit_date DESC,
               s.source ASC NULLS LAST, s.medium ASC NULLS LAST, s.campaign ASC NULLS LAST,
               s.landing_page ASC NULLS LAST) AS rn
    FROM s JOIN leads AS l ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
    WHERE s.medium IS NOT NULL AND s.medium <> 'organic'
),
credited AS (
    SELECT landing_path, count(*) AS n FROM pairs WHERE rn = 1 GROUP BY 1
),
traffic AS (
    SELECT landing_path, count(*) AS visits, count(DISTINCT visitor_id) AS visitors FROM s GROUP BY 1
)
SELECT t.landing_path, t.visits::BIGINT AS visits, t.visitors::BIGINT AS visitors,
       coalesce(c.n, 0)::BIGINT AS attributed_leads
FROM traffic AS t LEFT JOIN credited AS c ON c.landing_path IS NOT DISTINCT FROM t.landing_path
