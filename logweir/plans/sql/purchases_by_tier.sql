WITH bought AS (
    SELECT DISTINCT record_partition, record_offset, record_time, arrival_day, user_key,
           numbers['amount'] AS amount
    FROM logs
    WHERE texts['action'] = 'purchase' AND isfinite(amount) AND amount > 0
),
tiers AS (
    SELECT DISTINCT ON (user_key, record_time) user_key, record_time, texts['tier'] AS held
    FROM profiles
    ORDER BY record_partition DESC, record_offset DESC
)
SELECT date_trunc('week', arrival_day)::DATE AS arrival_week, ifnull(held, 'null') AS tier,
       count(*) AS purchases, count(DISTINCT user_key) AS buyers, sum(amount) AS revenue
FROM bought
ASOF LEFT JOIN tiers USING (user_key, record_time)
GROUP BY ALL
