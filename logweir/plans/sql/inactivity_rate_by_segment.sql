SELECT field_name, ifnull(texts[field_name], 'null') AS segment,
       count(*) AS user_count,
       count(*) FILTER (seconds_idle > 604800) AS inactive_count,
       inactive_count / user_count AS inactive_share
FROM (SELECT *, unnest(['tier', 'region', 'opt_in']) AS field_name FROM users)
LEFT JOIN latest USING (user_key)
GROUP BY field_name, segment
