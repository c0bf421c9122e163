-- Records equal in user, clicks and time at two or more log positions.
SELECT user_key, clicks, ts, count(DISTINCT seq) AS n_copies, min(seq) AS first_seq
FROM user_clicks GROUP BY user_key, clicks, ts HAVING count(DISTINCT seq) >= 2
