WITH uses AS (
    SELECT DISTINCT topic, record_partition, record_offset, record_time, field_name, field_text,
           translate(field_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS column_name
    FROM service_records
    JOIN fields USING (record_value)
),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY topic, record_partition, record_offset, column_name) AS n
    FROM uses
)
SELECT topic, column_name, count(DISTINCT field_name) AS spellings,
       count(*) FILTER (n = 1) AS record_count, count(*) FILTER (n = 2) AS clash_count,
       max(length(field_text)) AS max_length, min(record_time) AS first_seen,
       length(column_name) BETWEEN 1 AND 64 AS usable
FROM numbered
GROUP BY topic, column_name
