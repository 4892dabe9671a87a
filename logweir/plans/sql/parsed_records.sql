-- The topics with their values read, and the per-user tables that the other statements share.
-- DuckDB's parser allows NaN and trailing commas, which are ruled out here. It refuses text after a
-- complete object, so these statements hold only for tables without such values.
WITH records AS (
    SELECT 'activity_logs' AS source, * FROM activity_logs
    UNION ALL BY NAME SELECT 'profile_updates' AS source, * FROM profile_updates
    UNION ALL BY NAME SELECT 'service_records' AS source, * FROM service_records
),
objects AS MATERIALIZED (
    SELECT DISTINCT record_value
    FROM records
    WHERE json_valid(record_value)
      AND regexp_matches(record_value, '^\s*\{')
      AND NOT regexp_matches(
          regexp_replace(record_value, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
),
members AS (
    SELECT record_value, name, min(place) AS place, arg_max(json::VARCHAR, place) AS json
    FROM (
        SELECT record_value,
               unnest(json_keys(record_value)) AS name,
               unnest(json_extract(record_value, '$.*')) AS json,
               generate_subscripts(json_keys(record_value), 1) AS place
        FROM objects
    )
    GROUP BY record_value, name
),
typed_members AS (
    SELECT *,
           CASE json[1] WHEN '"' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
                        WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
                        ELSE 'number' END AS field_type,
           if(regexp_matches(json, '^-?\d+[.eE]'), try_cast(json AS DOUBLE), NULL) AS x,
           trim(regexp_replace(x::VARCHAR, 'e.*|[-.]', '', 'g'), '0') AS digits
    FROM members
),
fields AS (
    SELECT record_value,
           name AS field_name,
           row_number() OVER (PARTITION BY record_value ORDER BY place)::INT AS field_position,
           field_type,
           CASE WHEN field_type = 'string' THEN json_extract_string(json, '$')
                WHEN field_type IN ('object', 'array') THEN ''
                WHEN x IS NULL THEN json
                WHEN x = 0 OR abs(x) >= 1e-3 AND abs(x) < 1e7 THEN x::VARCHAR
                ELSE concat(if(x < 0, '-', ''), digits[1], '.', ifnull(nullif(digits[2:], ''), '0'),
                            'E', split_part(printf('%.15e', x), 'e', 2)::INT) END AS field_text
    FROM typed_members
),
parsed AS (
    SELECT records.*,
           objects.record_value IS NOT NULL AS is_object,
           texts,
           types,
           epoch(date_trunc('second', timezone('UTC', record_time)))::BIGINT AS arrival_second,
           timezone('UTC', record_time)::DATE AS arrival_day,
           ifnull(texts['user'], 'unknown') AS user_key,
           numbers,
           coalesce(try_cast(trunc(numbers['timestamp']) AS BIGINT),
                    (types['timestamp'] = 'boolean' AND texts['timestamp'] = 'true')::INT,
                    0) AS activity_time
    FROM records
    LEFT JOIN objects ON objects.record_value = records.record_value
    LEFT JOIN (
        SELECT record_value AS value,
               map(list(field_name), list(field_text)) AS texts,
               map(list(field_name), list(field_type)) AS types,
               map(list(field_name), list(try_cast(regexp_replace(regexp_extract(
                   field_text,
                   '^[\x00- ]*([+-]?(Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?))[\x00- ]*$',
                   1), '[fFdD]$', '') AS DOUBLE))) AS numbers
        FROM fields
        GROUP BY record_value
    ) ON value = records.record_value
),
log_rows AS (SELECT * FROM parsed WHERE source = 'activity_logs'),
logs AS (SELECT * FROM log_rows WHERE record_value IS NOT NULL),
profiles AS (SELECT * FROM parsed WHERE source = 'profile_updates' AND record_value IS NOT NULL),
timely AS (
    SELECT *, make_timestamp(activity_time * 1000000)::DATE AS activity_day
    FROM logs
    WHERE user_key != 'unknown'
      AND activity_time BETWEEN arrival_second - 604800 AND arrival_second + 300
),
users AS (
    SELECT user_key,
           greatest(max(activity_time), 0) AS last_activity,
           1745798400 - last_activity AS seconds_idle
    FROM logs
    GROUP BY user_key
),
latest AS (
    SELECT DISTINCT ON (user_key) *
    FROM profiles
    ORDER BY record_time DESC, record_partition DESC, record_offset DESC
)
