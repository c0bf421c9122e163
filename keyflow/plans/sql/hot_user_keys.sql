-- User keys with at least 1% of all click records.
WITH clicks AS (
    SELECT DISTINCT seq, user_key, clicks, ts FROM user_clicks
    WHERE user_key IS NOT NULL AND clicks IS NOT NULL
),
per_user AS (SELECT user_key, count(*) AS n_records FROM clicks GROUP BY user_key),
total AS (SELECT sum(n_records) AS n FROM per_user)
SELECT user_key, n_records, CAST(n_records AS DOUBLE) / total.n AS share
FROM per_user, total WHERE n_records >= 0.01 * total.n
