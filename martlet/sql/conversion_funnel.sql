WITH ev AS (
    SELECT * FROM shop_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
w AS (SELECT DISTINCT user_id, event_type FROM ev
      WHERE event_date >= TIMESTAMP '2025-11-08 00:00:00' AND user_id IS NOT NULL),
u1 AS (SELECT user_id FROM w WHERE event_type = 'page_view'),
u2 AS (SELECT user_id FROM u1 WHERE user_id IN (SELECT user_id FROM w WHERE event_type = 'add_to_cart')),
u3 AS (SELECT user_id FROM u2 WHERE user_id IN (SELECT user_id FROM w WHERE event_type = 'checkout')),
u4 AS (SELECT user_id FROM u3 WHERE user_id IN (SELECT user_id FROM w WHERE event_type = 'purchase')),
c AS (
    SELECT 1 AS step, 'page_view' AS event_type, (SELECT count(*) FROM u1) AS users
    UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM u2)
    UNION ALL SELECT 3, 'checkout', (SELECT count(*) FROM u3)
    UNION ALL SELECT 4, 'purchase', (SELECT count(*) FROM u4)
)
SELECT step, event_type, users::BIGINT AS users,
       CASE WHEN (SELECT count(*) FROM u1) > 0
            THEN ((2 * 1000 * users + (SELECT count(*) FROM u1)) // (2 * (SELECT count(*) FROM u1))) / 10.0 END
           AS share_pct
FROM c ORDER BY step
