-- Click records in wire form.
SELECT DISTINCT seq, encode(user_key) AS key, unhex(lpad(hex(clicks), 16, '0')) AS value, ts AS timestamp
FROM user_clicks
