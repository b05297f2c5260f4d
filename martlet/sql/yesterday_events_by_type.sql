WITH ev AS (
    SELECT * FROM shop_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT event_type, count(*)::BIGINT AS event_count FROM ev
WHERE event_date >= TIMESTAMP '2025-11-14 00:00:00' AND event_date < TIMESTAMP '2025-11-15 00:00:00'
GROUP BY event_type ORDER BY event_count DESC, event_type
