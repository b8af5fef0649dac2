-- Both feeds stacked with the feed name; distinct valid rows per feed.
SELECT DISTINCT 'vk' AS feed, * FROM vk_ads WHERE daily_spent IS NULL OR daily_spent >= 0
UNION ALL
SELECT DISTINCT 'ya' AS feed, * FROM ya_ads WHERE daily_spent IS NULL OR daily_spent >= 0
