SELECT record_partition, record_offset, user_key, arrival_second AS reported_at,
       max(greatest(activity_time, 0)) OVER (
           PARTITION BY user_key ORDER BY record_time, record_partition, record_offset
       ) AS last_activity
FROM logs
QUALIFY reported_at - last_activity > 3600
