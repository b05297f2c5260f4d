SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(amount) AS total_revenue
FROM shop_orders WHERE status = 'completed' AND currency = 'USD'
GROUP BY ALL ORDER BY month
