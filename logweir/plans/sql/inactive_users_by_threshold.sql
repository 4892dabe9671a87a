SELECT DISTINCT idle_seconds, user_key, last_activity
FROM users
JOIN job_requests ON route = 'inactivity' AND seconds_idle > idle_seconds
