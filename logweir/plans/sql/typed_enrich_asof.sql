WITH signups AS (
    SELECT ifnull(user_id::VARCHAR, 'unknown') AS owner, ts AS since, max(event_id) AS signup_id
    FROM events
    WHERE event_type = 'signup' AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT event_id, user_id, signup_id
FROM events
ASOF LEFT JOIN signups ON owner = ifnull(user_id::VARCHAR, 'unknown') AND ts >= since
WHERE event_type IS DISTINCT FROM 'signup'
