WITH ev AS (
    SELECT * FROM shop_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT CAST(event_date AS DATE) AS event_day, count(*)::BIGINT AS total_events,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) > CAST(event_date AS DATE))::BIGINT AS late_events,
       max(floor(epoch_us(ingested_at - event_date) / 1e6))
           FILTER (WHERE CAST(ingested_at AS DATE) > CAST(event_date AS DATE))::BIGINT AS max_delay_seconds
FROM ev GROUP BY 1 ORDER BY 1
