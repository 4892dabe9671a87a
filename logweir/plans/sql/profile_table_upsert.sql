SELECT user_key, record_time AS updated_at,
       texts['tier'] AS tier, texts['region'] AS region, texts['email'] AS email
FROM latest
