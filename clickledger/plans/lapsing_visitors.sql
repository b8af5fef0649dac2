-- First time a visitor with three or more visits stays away for seven days.
WITH visit AS (
    SELECT visitor_id, loaded_at, count(*) AS here FROM (SELECT DISTINCT * FROM sessions) GROUP BY ALL
), followed AS (
    SELECT visitor_id, loaded_at, sum(here) OVER w AS visits, lead(loaded_at) OVER w AS next_time,
           (SELECT max(loaded_at) FROM sessions) AS latest
    FROM visit WINDOW w AS (PARTITION BY visitor_id ORDER BY loaded_at)
)
SELECT visitor_id, loaded_at AS last_seen, loaded_at + INTERVAL 7 DAY AS alert_at, visits::BIGINT AS visits
FROM followed
WHERE visits >= 3 AND latest > loaded_at + INTERVAL 7 DAY
  AND (next_time IS NULL OR next_time > loaded_at + INTERVAL 7 DAY)
QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY loaded_at) = 1
