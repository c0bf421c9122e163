-- All clicks published before any change: every valid click counts under UNKNOWN.
WITH clicks AS (
    SELECT DISTINCT seq, user_key, clicks, ts FROM user_clicks
    WHERE user_key IS NOT NULL AND clicks IS NOT NULL
)
SELECT 'UNKNOWN' AS region, count(*) AS n_records FROM clicks WHERE clicks >= 0 HAVING count(*) > 0
