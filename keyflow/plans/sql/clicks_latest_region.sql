-- Every click with its user's final region.
WITH clicks AS (
    SELECT DISTINCT seq, user_key, clicks, ts FROM user_clicks
    WHERE user_key IS NOT NULL AND clicks IS NOT NULL
),
changes AS (
    SELECT DISTINCT seq, user_key, region, ts FROM user_regions WHERE user_key IS NOT NULL
),
latest AS (
    SELECT user_key, region, ts, seq FROM changes
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY seq DESC) = 1
)
SELECT c.seq, c.user_key, c.clicks, COALESCE(l.region, 'UNKNOWN') AS region
FROM clicks c LEFT JOIN latest l ON c.user_key = l.user_key
