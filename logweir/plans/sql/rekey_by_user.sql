SELECT DISTINCT record_partition, record_offset, user_key,
       dense_rank() OVER (
           PARTITION BY user_key ORDER BY record_time, record_partition, record_offset
       ) AS user_position,
       record_value
FROM logs
