-- Spend groups of both feeds that match no attributed visitor group.
WITH win AS (
    SELECT * FROM (
        SELECT visitor_id, visit_date, source, medium, campaign,
               row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date DESC NULLS FIRST,
                   source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST) AS rn
        FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic') WHERE rn = 1
),
spend AS (
    SELECT campaign_date AS visit_date, utm_source, utm_medium, utm_campaign,
           sum(daily_spent)::BIGINT AS total_cost, count(*)::BIGINT AS feed_rows
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
    GROUP BY 1, 2, 3, 4
)
SELECT * FROM spend AS sp
WHERE NOT EXISTS (
    SELECT 1 FROM win AS w
    WHERE CAST(w.visit_date AS DATE) = sp.visit_date AND w.source = sp.utm_source
      AND w.medium = sp.utm_medium AND w.campaign = sp.utm_campaign)
