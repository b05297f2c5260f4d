SELECT CAST(order_date AS DATE) AS order_day, count(*)::BIGINT AS total_orders
FROM shop_orders GROUP BY 1 ORDER BY total_orders DESC, order_day LIMIT 5
