-- Visits of a visitor with at most 30 minutes between neighbours.
WITH visit AS (
    SELECT DISTINCT * FROM sessions WHERE visit_date IS NOT NULL
), marked AS (
    SELECT *, coalesce(visit_date - lag(visit_date) OVER (PARTITION BY visitor_id ORDER BY visit_date)
                       > INTERVAL 30 MINUTE, true)::INT AS opens
    FROM visit
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY visitor_id ORDER BY visit_date) AS number FROM marked
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY visitor_id, number ORDER BY visit_date, source NULLS LAST,
                                 medium NULLS LAST, campaign NULLS LAST, landing_page NULLS LAST) AS place
    FROM numbered
)
SELECT visitor_id, min(visit_date) AS session_start, max(visit_date) AS session_end, count(*) AS visits,
       max(source) FILTER (place = 1) AS entry_source, max(medium) FILTER (place = 1) AS entry_medium,
       max(campaign) FILTER (place = 1) AS entry_campaign, max(landing_page) FILTER (place = 1) AS entry_page
FROM ordered GROUP BY visitor_id, number
