"""Sources for records and job requests: stored tables, Kafka topics and timed replays."""
