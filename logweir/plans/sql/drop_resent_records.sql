SELECT record_partition, record_offset, record_key, record_value
FROM activity_logs
QUALIFY ifnull(epoch_us(record_time) - lag(epoch_us(record_time)) OVER (
    PARTITION BY record_key, record_value ORDER BY record_time, record_partition, record_offset
) > 3600000000, true)
