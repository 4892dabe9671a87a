SELECT user_key,
       if(min(source) = 'activity_logs', 'profile', 'activity') AS missing,
       count(DISTINCT (record_partition, record_offset)) AS record_count,
       min(record_time) AS first_seen,
       max(record_time) AS last_seen
FROM (SELECT * FROM logs UNION ALL SELECT * FROM profiles)
GROUP BY user_key
HAVING count(DISTINCT source) = 1
