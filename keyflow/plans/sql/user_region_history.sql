-- Validity intervals of each change.
WITH changes AS (
    SELECT DISTINCT seq, user_key, region, ts FROM user_regions WHERE user_key IS NOT NULL
)
SELECT seq AS from_seq, user_key, region,
       lead(seq) OVER (PARTITION BY user_key ORDER BY seq) AS to_seq, ts AS from_ts
FROM changes
