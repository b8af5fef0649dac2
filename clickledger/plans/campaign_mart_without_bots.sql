-- The campaign mart without visitors who made more than 50 visits on one day.
WITH bots AS MATERIALIZED (
    SELECT DISTINCT visitor_id FROM sessions WHERE visit_date IS NOT NULL
    GROUP BY visitor_id, visit_date::DATE HAVING count(*) > 50
),
all_visits AS MATERIALIZED (SELECT * FROM sessions),
mart AS (
    WITH sessions AS (SELECT * FROM all_visits WHERE visitor_id NOT IN (FROM bots))
    SELECT * FROM (
{campaign_mart}
    )
)
SELECT * FROM mart
