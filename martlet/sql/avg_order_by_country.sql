SELECT u.country, (sign(CAST((sum(o.amount)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(o.amount)) * 100 AS HUGEINT)) + (count(*))) // (2 * (count(*))))) / 100.0 AS avg_order
FROM shop_orders o JOIN shop_users u ON u.user_id = o.user_id
WHERE o.status = 'completed'
GROUP BY u.country ORDER BY avg_order DESC, country NULLS LAST
