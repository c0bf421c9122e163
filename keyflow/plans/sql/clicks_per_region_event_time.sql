-- Valid clicks per region in force at the click's event time: greatest (ts, seq) with ts <= click ts.
WITH clicks AS (
    SELECT DISTINCT seq, user_key, clicks, ts FROM user_clicks
    WHERE user_key IS NOT NULL AND clicks IS NOT NULL
),
changes AS (
    SELECT DISTINCT seq, user_key, region, ts FROM user_regions WHERE user_key IS NOT NULL
),
tagged AS (
    SELECT user_key, ts, seq, 1 AS side, clicks, NULL AS version FROM clicks
    UNION ALL
    SELECT user_key, ts, seq, 0 AS side, NULL AS clicks, {'region': region} AS version FROM changes
),
scanned AS (
    SELECT *, last_value(version IGNORE NULLS) OVER (
        PARTITION BY user_key ORDER BY ts, side, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS found
    FROM tagged
),
enriched AS (
    SELECT seq, clicks, COALESCE(found.region, 'UNKNOWN') AS region FROM scanned WHERE side = 1
)
SELECT region, count(*) AS n_records FROM enriched WHERE region <> '' AND clicks >= 0 GROUP BY region
