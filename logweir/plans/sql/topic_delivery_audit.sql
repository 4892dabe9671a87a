WITH delivered AS (
    SELECT source, ifnull(topic, source) AS topic, record_partition, record_offset, record_time,
           count(*) AS copies
    FROM (FROM records UNION ALL BY NAME SELECT 'sink_envelopes' AS source, * FROM sink_envelopes)
    GROUP BY ALL
),
steps AS (
    SELECT *,
           record_offset - lag(record_offset) OVER by_offset > 1 AS skips,
           record_time < lag(record_time) OVER by_offset AS reverses
    FROM delivered
    WINDOW by_offset AS (PARTITION BY source, topic, record_partition ORDER BY record_offset)
)
SELECT source, topic, record_partition, sum(copies)::BIGINT AS row_count, count(*) AS record_count,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(*) FILTER (skips) AS gap_count, count(*) FILTER (reverses) AS time_reversals
FROM steps
GROUP BY ALL
