WITH absences AS (
    SELECT lead(activity_day) OVER (PARTITION BY user_key ORDER BY activity_day) AS back,
           (ifnull(back, DATE '2025-04-27') - activity_day)::INT AS days_away
    FROM (SELECT DISTINCT user_key, activity_day FROM timely WHERE activity_time < 1745798400)
),
lengths AS (
    SELECT days_away, (sum(count(*)) OVER (ORDER BY days_away DESC))::BIGINT AS at_risk,
           count(back) AS returned
    FROM absences
    GROUP BY days_away
)
SELECT *, product(1 - returned / at_risk) OVER (ORDER BY days_away) AS still_away
FROM lengths
WHERE returned > 0
