SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
       count(*) AS active_users,
       max(count(*)) OVER (PARTITION BY cohort_week) AS cohort_size,
       active_users / cohort_size AS retained_share
FROM (
    SELECT week, min(week) OVER (PARTITION BY user_key) AS cohort_week
    FROM (SELECT DISTINCT user_key, date_trunc('week', activity_day)::DATE AS week FROM timely)
)
GROUP BY cohort_week, weeks_later
