SELECT DISTINCT record_partition, record_offset, arrival_day, user_key, activity_time,
       texts['action'] AS action,
       texts['page'] AS page,
       if(isfinite(numbers['amount']), numbers['amount'], NULL) AS amount,
       if(isfinite(numbers['duration_ms']), numbers['duration_ms'], NULL) AS duration_ms
FROM logs
WHERE is_object
