-- Exact click totals per region the user was in when the click arrived.
WITH clicks AS (
    SELECT DISTINCT seq, user_key, clicks, ts FROM user_clicks
    WHERE user_key IS NOT NULL AND clicks IS NOT NULL
),
changes AS (
    SELECT DISTINCT seq, user_key, region, ts FROM user_regions WHERE user_key IS NOT NULL
),
enriched AS (
    -- region in force at arrival: the change with the greatest seq below the click's
    SELECT c.seq, c.user_key, c.clicks, c.ts, r.region AS matched,
           COALESCE(r.region, 'UNKNOWN') AS region
    FROM clicks c ASOF LEFT JOIN changes r ON c.user_key = r.user_key AND c.seq > r.seq
),
flagged AS (
    SELECT *, CASE WHEN region = '' THEN 'region must be set'
                   WHEN clicks < 0 THEN 'clicks must not be negative' END AS violation
    FROM enriched
)
SELECT region, CAST(sum(clicks) AS DECIMAL(38, 0)) AS total_clicks
FROM flagged WHERE violation IS NULL GROUP BY region
