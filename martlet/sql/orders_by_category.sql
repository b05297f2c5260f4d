SELECT product_category, count(*)::BIGINT AS total_orders
FROM shop_orders GROUP BY ALL ORDER BY total_orders DESC, product_category NULLS LAST
