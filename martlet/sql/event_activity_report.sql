WITH ev AS (
    SELECT * FROM shop_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT event_type, count(*)::BIGINT AS event_count, count(DISTINCT user_id)::BIGINT AS unique_users,
       CASE WHEN (greatest(count(DISTINCT user_id), 1)) > 0 THEN ((2 * 10 * (count(*)) + (greatest(count(DISTINCT user_id), 1))) // (2 * (greatest(count(DISTINCT user_id), 1)))) / 10.0 END AS events_per_user
FROM ev WHERE event_date >= TIMESTAMP '2025-11-08 00:00:00'
GROUP BY event_type ORDER BY event_count DESC, event_type
