SELECT user_key, activity_time AS idle_since,
       lead(activity_time) OVER (PARTITION BY user_key ORDER BY activity_time) AS returned_at
FROM timely
QUALIFY ifnull(returned_at, 1745798400) - idle_since > 259200
