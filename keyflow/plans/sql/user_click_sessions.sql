-- Visits per user: a pause of more than 30 minutes starts a new one.
WITH clicks AS (
    SELECT DISTINCT seq, user_key, clicks, ts FROM user_clicks
    WHERE user_key IS NOT NULL AND clicks IS NOT NULL
),
changes AS (
    SELECT DISTINCT seq, user_key, region, ts FROM user_regions WHERE user_key IS NOT NULL
),
valid AS (
    -- region in force at arrival: the change with the greatest seq below the click's
    SELECT c.seq, c.user_key, c.clicks, c.ts, COALESCE(r.region, 'UNKNOWN') AS region
    FROM clicks c ASOF LEFT JOIN changes r ON c.user_key = r.user_key AND c.seq > r.seq
    WHERE COALESCE(r.region, 'UNKNOWN') <> '' AND c.clicks >= 0
),
marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_key ORDER BY ts, seq) > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS opens
    FROM valid
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_key ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT user_key, min(ts) AS session_start, max(ts) AS session_end, arg_min(region, (ts, seq)) AS region,
       count(*) AS n_records, CAST(sum(clicks) AS DECIMAL(38, 0)) AS total_clicks
FROM numbered GROUP BY user_key, visit
