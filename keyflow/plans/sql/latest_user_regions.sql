-- The changelog read as an upsert table.
WITH changes AS (
    SELECT DISTINCT seq, user_key, region, ts FROM user_regions WHERE user_key IS NOT NULL
),
latest AS (
    SELECT user_key, region, ts, seq FROM changes
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY seq DESC) = 1
)
SELECT user_key, region, ts, seq FROM latest WHERE region IS NOT NULL
