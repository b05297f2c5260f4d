SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, currency,
       sum(amount) AS total_revenue, count(*)::BIGINT AS orders
FROM shop_orders WHERE status = 'completed'
GROUP BY ALL ORDER BY month, currency NULLS LAST
