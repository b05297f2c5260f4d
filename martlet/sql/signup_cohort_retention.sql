WITH ev AS (
    SELECT * FROM shop_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
cohorts AS (
    SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, count(*) AS cohort_size
    FROM shop_users WHERE signup_date IS NOT NULL GROUP BY 1
),
last AS (SELECT CAST(date_trunc('month', max(event_date)) AS DATE) AS m FROM shop_events),
grid AS (
    SELECT c.cohort_month, c.cohort_size, k AS months_since_signup
    FROM cohorts c, last,
         range(0, CAST(date_diff('month', c.cohort_month, last.m) AS BIGINT) + 1) AS r(k)
    WHERE c.cohort_month <= last.m
)
SELECT g.cohort_month, CAST(g.months_since_signup AS INTEGER) AS months_since_signup,
       g.cohort_size::BIGINT AS cohort_size,
       (SELECT count(DISTINCT u.user_id) FROM ev JOIN shop_users u ON u.user_id = ev.user_id
        WHERE CAST(date_trunc('month', u.signup_date) AS DATE) = g.cohort_month
          AND CAST(date_trunc('month', ev.event_date) AS DATE)
              = g.cohort_month + to_months(CAST(g.months_since_signup AS INTEGER)))::BIGINT AS active_users,
       ((2 * 1000 * (SELECT count(DISTINCT u.user_id) FROM ev JOIN shop_users u ON u.user_id = ev.user_id
        WHERE CAST(date_trunc('month', u.signup_date) AS DATE) = g.cohort_month
          AND CAST(date_trunc('month', ev.event_date) AS DATE)
              = g.cohort_month + to_months(CAST(g.months_since_signup AS INTEGER))) + g.cohort_size)
        // (2 * g.cohort_size)) / 10.0 AS retention_pct
FROM grid g ORDER BY 1, 2
