WITH ev AS (
    SELECT * FROM shop_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT CAST(event_date AS DATE) AS event_day, event_type, count(*)::BIGINT AS event_count
FROM ev GROUP BY 1, 2
