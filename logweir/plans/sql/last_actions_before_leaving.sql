SELECT ifnull(texts['action'], 'null') AS action, ifnull(texts['page'], 'null') AS page,
       count(*) AS user_count, count(*) / sum(count(*)) OVER () AS user_share
FROM (
    SELECT DISTINCT ON (user_key) *
    FROM logs
    ORDER BY activity_time DESC, record_time DESC, record_partition DESC, record_offset DESC
)
WHERE activity_time > 0 AND 1745798400 - activity_time > 604800
GROUP BY action, page
