WITH ev AS (
    SELECT * FROM shop_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
days AS (
    SELECT CAST(d AS DATE) AS report_date
    FROM generate_series(TIMESTAMP '2024-06-01', TIMESTAMP '2026-01-31', INTERVAL 1 DAY) AS t(d)
),
a AS (
    SELECT report_date,
           (SELECT count(DISTINCT user_id) FROM ev WHERE CAST(ev.event_date AS DATE) = days.report_date)::BIGINT
               AS active_users,
           (SELECT count(*) FROM ev WHERE CAST(ev.event_date AS DATE) = days.report_date)::BIGINT AS events
    FROM days
)
SELECT report_date, active_users, events,
       CASE WHEN active_users > 0 THEN ((2 * 100 * events + active_users) // (2 * active_users)) / 100.0 END
           AS events_per_user
FROM a ORDER BY report_date
