-- Kaplan-Meier curve of open leads per learning format, with the share sold.
WITH history AS (
{lead_history}
), seen AS (
    SELECT max(t) AS seen_at FROM (SELECT updated_at AS t FROM leads UNION ALL SELECT changed_at FROM lead_changes)
), closing AS (
    SELECT DISTINCT ON (lead_id) lead_id, valid_from AS moment, created_at, learning_format, status_id
    FROM history WHERE status_id IN (142, 143) ORDER BY lead_id, valid_from
), still_open AS (
    SELECT DISTINCT ON (lead_id) lead_id, coalesce(valid_to, seen_at) AS moment, created_at, learning_format, 0 AS status_id
    FROM history, seen WHERE lead_id NOT IN (SELECT lead_id FROM closing) ORDER BY lead_id, valid_from DESC
), aged AS (
    SELECT learning_format, status_id,
           greatest(floor((epoch_us(moment) - epoch_us(created_at)) / 86400000000.0), 0)::BIGINT AS day
    FROM (FROM closing UNION ALL FROM still_open) WHERE created_at IS NOT NULL
), daily AS (
    SELECT d.learning_format, d.day, count(*) FILTER (a.day >= d.day) AS at_risk,
           count(*) FILTER (a.day = d.day AND status_id = 142) AS sold,
           count(*) FILTER (a.day = d.day AND status_id = 143) AS lost
    FROM (SELECT DISTINCT learning_format, day FROM aged WHERE status_id <> 0) d
    JOIN aged a ON a.learning_format IS NOT DISTINCT FROM d.learning_format
    GROUP BY ALL
), curve AS (
    SELECT *, product(1 - (sold + lost) / at_risk) OVER (PARTITION BY learning_format ORDER BY day) AS share_open FROM daily
), stepped AS (
    SELECT *, lag(share_open, 1, 1.0) OVER (PARTITION BY learning_format ORDER BY day) AS before FROM curve
)
SELECT learning_format, day, at_risk, sold, lost, share_open,
       sum(sold / at_risk * before) OVER (PARTITION BY learning_format ORDER BY day) AS share_sold
FROM stepped
