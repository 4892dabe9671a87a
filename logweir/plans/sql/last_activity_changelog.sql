SELECT record_partition, record_offset, user_key,
       max(greatest(activity_time, 0)) OVER (
           PARTITION BY user_key ORDER BY record_time, record_partition, record_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS previous_activity,
       greatest(activity_time, 0) AS last_activity
FROM logs
QUALIFY previous_activity IS NULL OR last_activity > previous_activity
