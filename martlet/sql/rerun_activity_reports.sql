WITH ev AS (
    SELECT * FROM shop_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
reports AS (
    SELECT CAST(d AS DATE) AS report_date
    FROM generate_series(TIMESTAMP '2024-06-01', TIMESTAMP '2026-01-31', INTERVAL 1 DAY) AS t(d)
),
counted AS (
    SELECT report_date, event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users
    FROM reports JOIN ev ON event_date >= report_date - INTERVAL 7 DAY AND event_date < report_date
    GROUP BY ALL
)
SELECT *, (20 * event_count + greatest(unique_users, 1)) // (2 * greatest(unique_users, 1)) / 10.0 AS events_per_user
FROM counted
