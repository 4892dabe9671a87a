SELECT ifnull(to_json(names)::VARCHAR, '[]') AS field_list,
       count(DISTINCT (record_partition, record_offset)) AS record_count,
       min(record_time) AS first_seen, max(record_time) AS last_seen
FROM logs
LEFT JOIN (
    SELECT record_value, list(field_name ORDER BY field_position) AS names
    FROM fields
    GROUP BY record_value
) USING (record_value)
WHERE is_object
GROUP BY field_list
