WITH timed AS (SELECT user_id, epoch(date_trunc('second', ts))::BIGINT AS seconds FROM events)
SELECT ifnull(user_id::VARCHAR, 'unknown') AS user_key,
       greatest(max(seconds), 0) AS last_activity,
       c_mktsegment AS segment
FROM timed
LEFT JOIN customer ON c_custkey = user_id
GROUP BY user_id, c_mktsegment
HAVING (SELECT max(seconds) FROM timed) - last_activity > 43200
