SELECT user_key AS record_key, last_activity,
       json_object('user', user_key, 'timestamp', last_activity)::VARCHAR AS record_value
FROM users
WHERE seconds_idle > 604800
