SELECT user_key,
       max(greatest(activity_time, 0)) FILTER (texts['action'] = 'purchase') AS last_purchase,
       max(greatest(activity_time, 0)) AS last_activity
FROM logs
GROUP BY user_key
HAVING 1745798400 - last_purchase > 1209600 AND 1745798400 - last_activity <= 604800
