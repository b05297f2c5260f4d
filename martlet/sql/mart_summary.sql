SELECT count(*)::BIGINT AS total_days, min(report_date) AS first_date, max(report_date) AS last_date,
       CASE WHEN count(total_revenue) > 0 THEN (sign(CAST((sum(total_revenue)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(total_revenue)) * 100 AS HUGEINT)) + (count(total_revenue))) // (2 * (count(total_revenue))))) / 100.0 END
           AS avg_daily_revenue
FROM metrics_snapshot
