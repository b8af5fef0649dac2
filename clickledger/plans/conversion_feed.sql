-- Leads with the latest paid click of their visitor within the 30 days before.
SELECT lead_id, created_at, amount, visit_date AS click_time, source AS utm_source, medium AS utm_medium,
       campaign AS utm_campaign,
       nullif(regexp_extract(regexp_extract(landing_page, '^[^?#]*\?([^#]*)', 1), '(?:^|&)clid=([^&]*)', 1), '') AS click_id
FROM leads JOIN sessions USING (visitor_id)
WHERE medium <> 'organic' AND visit_date <= loaded_at AND loaded_at <= visit_date + INTERVAL 14 DAY
  AND visit_date <= created_at AND visit_date >= created_at - INTERVAL 30 DAY
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY visit_date DESC, source NULLS LAST, medium NULLS LAST,
                           campaign NULLS LAST, landing_page NULLS LAST) = 1
