SELECT event_id, ts, user_id, event_type, value, c_mktsegment AS segment
FROM events
LEFT JOIN customer ON c_custkey = user_id
WHERE value > 50 AND NOT isnan(value)
