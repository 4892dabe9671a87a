SELECT user_key,
       max(greatest(activity_time, 0)) FILTER (arrival_day < '2025-04-14') AS previous_activity,
       max(greatest(activity_time, 0)) AS last_activity,
       CASE WHEN previous_activity IS NULL THEN 'inserted'
            WHEN last_activity > previous_activity THEN 'updated'
            ELSE 'unchanged' END AS change
FROM logs
GROUP BY user_key
