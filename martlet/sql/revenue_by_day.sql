SELECT report_date, sum(total_revenue) AS total_revenue
FROM metrics_snapshot GROUP BY report_date ORDER BY report_date
