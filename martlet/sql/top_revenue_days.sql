SELECT report_date, total_revenue FROM metrics_snapshot
WHERE total_revenue IS NOT NULL ORDER BY total_revenue DESC, report_date LIMIT 10
