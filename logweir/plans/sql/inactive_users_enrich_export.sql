SELECT user_key, last_activity::VARCHAR AS last_activity,
       ifnull(texts['email'], 'null') AS email, ifnull(texts['tier'], 'null') AS tier
FROM users
JOIN latest USING (user_key)
WHERE seconds_idle > 604800 AND texts['opt_in'] = 'true'
