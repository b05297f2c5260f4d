WITH ev AS (
    SELECT * FROM shop_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT u.username, u.country, count(*)::BIGINT AS total_events,
       count(DISTINCT ev.event_type)::BIGINT AS event_types_used
FROM ev JOIN shop_users u ON u.user_id = ev.user_id
WHERE ev.event_date >= TIMESTAMP '2025-11-08 00:00:00'
GROUP BY u.username, u.country
ORDER BY total_events DESC, username NULLS LAST, country NULLS LAST LIMIT 10
