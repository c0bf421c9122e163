-- Click records with a key and a value.
WITH clicks AS (
    SELECT DISTINCT seq, user_key, clicks, ts FROM user_clicks
    WHERE user_key IS NOT NULL AND clicks IS NOT NULL
)
SELECT seq, user_key, clicks, ts FROM clicks
