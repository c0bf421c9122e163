-- Exact click sum per user key.
WITH clicks AS (
    SELECT DISTINCT seq, user_key, clicks, ts FROM user_clicks
    WHERE user_key IS NOT NULL AND clicks IS NOT NULL
)
SELECT user_key, CAST(sum(clicks) AS DECIMAL(38, 0)) AS total_clicks FROM clicks GROUP BY user_key
