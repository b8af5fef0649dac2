-- Tag values that differ from their trimmed lower-case form.
WITH tags AS (
    SELECT 'sessions' AS table_name, 'source' AS column_name, source AS raw_value FROM sessions
    UNION ALL SELECT 'sessions', 'medium', medium FROM sessions
    UNION ALL SELECT 'sessions', 'campaign', campaign FROM sessions
    UNION ALL SELECT 'vk_ads', 'utm_source', utm_source FROM vk_ads
    UNION ALL SELECT 'vk_ads', 'utm_medium', utm_medium FROM vk_ads
    UNION ALL SELECT 'vk_ads', 'utm_campaign', utm_campaign FROM vk_ads
    UNION ALL SELECT 'ya_ads', 'utm_source', utm_source FROM ya_ads
    UNION ALL SELECT 'ya_ads', 'utm_medium', utm_medium FROM ya_ads
    UNION ALL SELECT 'ya_ads', 'utm_campaign', utm_campaign FROM ya_ads
), counted AS (
    SELECT table_name, column_name, raw_value, count(*) AS row_count,
           lower(regexp_replace(raw_value, '^[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+|[\s\p{Zs}\x{85}\x{2028}\x{2029}\x{0B}]+$', '', 'g')) AS normalized_value
    FROM tags WHERE raw_value IS NOT NULL GROUP BY 1, 2, 3
)
SELECT d.table_name, d.column_name, d.raw_value, d.normalized_value, d.row_count::BIGINT AS row_count,
       EXISTS (SELECT 1 FROM counted AS c WHERE c.table_name = d.table_name AND c.column_name = d.column_name
               AND c.raw_value = d.normalized_value) AS matches_clean
FROM counted AS d WHERE d.raw_value <> d.normalized_value
