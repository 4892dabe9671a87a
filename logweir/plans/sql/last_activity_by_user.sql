SELECT user_key, last_activity
FROM users
