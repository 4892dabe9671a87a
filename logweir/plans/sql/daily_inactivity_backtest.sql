WITH checks AS (
    SELECT unnest(generate_series(DATE '2025-03-03', DATE '2025-04-28', INTERVAL 1 DAY)) AS night
),
verdicts AS (
    SELECT night, user_key,
           epoch(night) - greatest(max(activity_time), 0) > 604800 AS idle
    FROM checks
    JOIN logs ON arrival_day < night
    GROUP BY night, user_key
),
compared AS (
    SELECT *, lag(idle, 1, false) OVER (PARTITION BY user_key ORDER BY night) AS was_idle
    FROM verdicts
)
SELECT night::DATE AS check_day,
       count(user_key) AS known_users,
       count(*) FILTER (idle) AS inactive_users,
       count(*) FILTER (idle AND NOT was_idle) AS newly_inactive,
       count(*) FILTER (was_idle AND NOT idle) AS regained
FROM checks
LEFT JOIN compared USING (night)
WHERE night >= DATE '2025-03-04'
GROUP BY night
