"""DataFrame-to-DataFrame operators: reports, the daily-metrics mart, dashboard data, checks."""
