SELECT to_timestamp(arrival_second // 3600 * 3600) AS hour_start,
       count(*) AS row_count,
       count(*) FILTER (NOT is_object) AS unreadable,
       count(*) FILTER (is_object AND texts['user'] IS NULL) AS anonymous,
       count(*) FILTER (activity_time > 0 AND activity_time < arrival_second - 3600) AS late,
       count(*) FILTER (activity_time > arrival_second + 300) AS future
FROM log_rows
GROUP BY hour_start
