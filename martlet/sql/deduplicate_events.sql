WITH ev AS (
    SELECT * FROM shop_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT event_id, user_id, event_type, event_date, platform, session_id, properties, ingested_at FROM ev
