SELECT * FROM shop_orders ORDER BY order_id LIMIT 10
