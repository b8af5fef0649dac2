-- Daily campaign mart: what each visitor's last paid click led to, per visit day
-- and tags, with the day's spend of both ad feeds on the same tags.  A group that
-- both feeds advertise counts once per feed.
WITH click AS (
    SELECT DISTINCT ON (visitor_id) visitor_id, visit_date AS clicked_at, source, medium, campaign
    FROM sessions
    WHERE medium <> 'organic'
    ORDER BY visitor_id, visit_date DESC NULLS FIRST, source NULLS LAST, medium NULLS LAST, campaign NULLS LAST
),
outcome AS (
    SELECT DISTINCT ON (click.visitor_id) click.*, lead_id, amount,
           coalesce(closing_reason = 'Успешная продажа', false) OR coalesce(status_id = 142, false) AS sold
    FROM click LEFT JOIN leads ON leads.visitor_id = click.visitor_id AND created_at >= clicked_at
    ORDER BY click.visitor_id, created_at NULLS LAST, lead_id
),
result AS (
    SELECT clicked_at::DATE AS day, source, medium, campaign, count(*) AS visitors, count(lead_id) AS leads,
           count(*) FILTER (WHERE sold) AS purchases, sum(coalesce(amount, 0)) AS income
    FROM outcome GROUP BY ALL
),
spend AS (
    SELECT campaign_date, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS spent,
           count(DISTINCT feed) AS feeds
    FROM (SELECT 1 AS feed, * FROM vk_ads UNION ALL SELECT 2 AS feed, * FROM ya_ads)
    GROUP BY ALL
)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, day AS visit_date,
       (visitors * coalesce(feeds, 1))::BIGINT AS visitors_count, spent::BIGINT AS total_cost,
       (leads * coalesce(feeds, 1))::BIGINT AS leads_count,
       (purchases * coalesce(feeds, 1))::BIGINT AS purchases_count,
       (income * coalesce(feeds, 1))::BIGINT AS revenue
FROM result LEFT JOIN spend
  ON campaign_date = day AND utm_source = source AND utm_medium = medium AND utm_campaign = campaign
