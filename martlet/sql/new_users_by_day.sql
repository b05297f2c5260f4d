SELECT report_date, sum(new_users)::BIGINT AS new_users
FROM metrics_snapshot GROUP BY report_date ORDER BY report_date
