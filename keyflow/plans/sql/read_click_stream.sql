-- Every click record once.
SELECT DISTINCT seq, user_key, clicks, ts FROM user_clicks
