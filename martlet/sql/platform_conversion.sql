WITH p AS (SELECT DISTINCT platform FROM shop_events),
a AS (
    SELECT platform, count(DISTINCT user_id) AS active_users,
           count(DISTINCT user_id) FILTER (
               WHERE user_id IN (SELECT user_id FROM shop_orders WHERE user_id IS NOT NULL)) AS ordering_users
    FROM shop_events WHERE user_id IS NOT NULL GROUP BY platform
)
SELECT p.platform, COALESCE(a.active_users, 0)::BIGINT AS active_users,
       COALESCE(a.ordering_users, 0)::BIGINT AS ordering_users,
       CASE WHEN (a.active_users) > 0 THEN ((2 * 1000 * (a.ordering_users) + (a.active_users)) // (2 * (a.active_users))) / 10.0 END AS conversion_pct
FROM p LEFT JOIN a ON a.platform IS NOT DISTINCT FROM p.platform
ORDER BY p.platform NULLS LAST
