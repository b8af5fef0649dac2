-- Control totals of the nightly run; attribution and the mart read the clean tables.
WITH visit AS MATERIALIZED (
{sessions_ingest}
), spend AS MATERIALIZED (
{ad_spend_ingest}
), current_lead AS MATERIALIZED (
{leads_upsert}
), bad_visit AS MATERIALIZED (
    SELECT count(*) AS n FROM sessions
    WHERE visit_date IS NULL OR visit_date < TIMESTAMP '2000-01-01 00:00:00' OR visit_date > loaded_at
), bad_spend AS MATERIALIZED (
    SELECT (SELECT count(*) FROM vk_ads WHERE daily_spent < 0) + (SELECT count(*) FROM ya_ads WHERE daily_spent < 0) AS n
), credited AS (
    WITH sessions AS (SELECT * FROM visit), leads AS (SELECT * FROM current_lead)
    SELECT * FROM (
{lead_attribution}
    )
), mart AS (
    WITH sessions AS (SELECT * FROM visit), leads AS (SELECT * FROM current_lead),
         vk_ads AS (SELECT * EXCLUDE feed FROM spend WHERE feed = 'vk'),
         ya_ads AS (SELECT * EXCLUDE feed FROM spend WHERE feed = 'ya')
    SELECT * FROM (
{campaign_mart}
    )
)
SELECT 'sessions_ingest' AS table_name, (SELECT count(*) FROM visit) AS rows_written,
       (SELECT n FROM bad_visit)::BIGINT AS rows_quarantined, NULL::BIGINT AS money_total
UNION ALL SELECT 'ad_spend_ingest', count(*), (SELECT n FROM bad_spend), sum(daily_spent)::BIGINT FROM spend
UNION ALL SELECT 'leads_upsert', count(*), 0, sum(amount)::BIGINT FROM current_lead
UNION ALL SELECT 'lead_attribution', count(*), 0, sum(amount)::BIGINT FROM credited
UNION ALL SELECT 'campaign_mart', count(*), 0, sum(revenue)::BIGINT FROM mart
