SELECT user_key,
       greatest(max(activity_time), 0) AS last_activity,
       max(arrival_second) AS last_arrival,
       if(1745798400 - last_arrival > 604800, 'hidden', 'reported_but_seen') AS verdict
FROM logs
GROUP BY user_key
HAVING (1745798400 - last_activity > 604800) != (1745798400 - last_arrival > 604800)
