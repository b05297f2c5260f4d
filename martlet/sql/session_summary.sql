WITH ev AS (
    SELECT * FROM shop_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
s AS (
    SELECT session_id, count(*) AS n, min(event_date) AS t0, max(event_date) AS t1
    FROM ev WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT CAST(t0 AS DATE) AS report_date,
       count(*)::BIGINT AS sessions,
       sum(n)::BIGINT AS events,
       count(*) FILTER (WHERE n = 1)::BIGINT AS bounces,
       ((2 * 100 * sum(n) + count(*)) // (2 * count(*))) / 100.0 AS avg_events,
       ((2 * 10 * sum(epoch_us(t1 - t0)) + count(*) * 1000000) // (2 * count(*) * 1000000)) / 10.0
           AS avg_duration_seconds
FROM s
WHERE t0 >= TIMESTAMP '2024-06-01' AND t0 < TIMESTAMP '2026-02-01'
GROUP BY 1 ORDER BY 1
