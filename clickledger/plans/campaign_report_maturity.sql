-- The funnel of each visit day, rebuilt from what was known some days later.
WITH history AS (
{lead_history}
), paid AS (
    SELECT * FROM sessions WHERE medium <> 'organic'
), drawn AS (
    SELECT day, age_days, (day + (age_days + 1)::INT)::TIMESTAMP AS report_time
    FROM (SELECT DISTINCT visit_date::DATE AS day FROM paid WHERE visit_date IS NOT NULL), (VALUES (1), (7), (14), (30)) v(age_days)
    WHERE (day + (age_days + 1)::INT)::TIMESTAMP <= (SELECT max(loaded_at) FROM sessions)
), winner AS (
    SELECT day, age_days, report_time, visitor_id, visit_date FROM drawn JOIN paid ON loaded_at <= report_time
    QUALIFY row_number() OVER (PARTITION BY day, age_days, visitor_id ORDER BY visit_date DESC NULLS FIRST) = 1
), credited AS (
    SELECT w.*, h.lead_id, h.amount, h.closing_reason, h.status_id
    FROM (SELECT * FROM winner WHERE visit_date::DATE = day) w
    LEFT JOIN history h ON h.visitor_id = w.visitor_id AND h.created_at >= w.visit_date
                       AND h.valid_from <= report_time AND (h.valid_to IS NULL OR h.valid_to > report_time)
    QUALIFY row_number() OVER (PARTITION BY day, age_days, w.visitor_id ORDER BY h.created_at, h.lead_id) = 1
)
SELECT day AS visit_date, age_days, count(visitor_id) AS visitors_count, count(lead_id) AS leads_count,
       count(*) FILTER (closing_reason = 'Успешная продажа' OR status_id = 142) AS purchases_count,
       coalesce(sum(amount), 0)::BIGINT AS revenue
FROM drawn LEFT JOIN credited USING (day, age_days) GROUP BY day, age_days
