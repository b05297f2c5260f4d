WITH days AS (
    SELECT CAST(d AS DATE) AS report_date
    FROM generate_series(TIMESTAMP '2024-06-01', TIMESTAMP '2026-01-31', INTERVAL 1 DAY) AS t(d)
)
SELECT report_date,
       (SELECT count(*) FROM shop_users u WHERE u.signup_date = days.report_date)::BIGINT AS new_users,
       (SELECT count(*) FROM shop_users u WHERE u.signup_date <= days.report_date)::BIGINT AS total_users
FROM days ORDER BY 1
