SELECT user_key, record_partition, record_offset, record_value
FROM latest
