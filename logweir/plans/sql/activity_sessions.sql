WITH marked AS (
    SELECT *,
           activity_time - lag(activity_time) OVER (PARTITION BY user_key ORDER BY activity_time)
               > 1800 AS opens
    FROM (SELECT DISTINCT ON (record_partition, record_offset) * FROM timely)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_key ORDER BY activity_time) AS visit
    FROM marked
)
SELECT user_key, min(activity_time) AS session_start, max(activity_time) AS session_end,
       count(*) AS record_count, count(*) FILTER (texts['action'] = 'purchase') AS purchases
FROM numbered
GROUP BY user_key, visit
