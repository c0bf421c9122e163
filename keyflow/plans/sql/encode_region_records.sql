-- Region changes in wire form.
SELECT DISTINCT seq, encode(user_key) AS key, encode(region) AS value, ts AS timestamp FROM user_regions
