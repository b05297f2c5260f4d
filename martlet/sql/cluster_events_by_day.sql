SELECT *, CAST(event_date AS DATE) AS event_day FROM shop_events
