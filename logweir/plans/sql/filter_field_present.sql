SELECT record_partition, record_offset, record_key, record_value
FROM logs
WHERE texts['coupon'] IS NOT NULL
