SELECT timezone('UTC', record_time)::DATE AS arrival_day,
       record_partition, record_offset, record_time, record_key, record_value
FROM activity_logs
