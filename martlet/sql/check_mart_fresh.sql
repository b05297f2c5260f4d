SELECT DATE '2025-11-14' AS report_date,
       (SELECT count(*) FROM metrics_snapshot WHERE report_date = DATE '2025-11-14')::BIGINT AS row_count,
       (SELECT max(total_orders) FROM metrics_snapshot WHERE report_date = DATE '2025-11-14')::BIGINT AS total_orders,
       (SELECT max(total_revenue) FROM metrics_snapshot WHERE report_date = DATE '2025-11-14') AS total_revenue
