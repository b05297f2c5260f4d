SELECT *, CAST(order_date AS DATE) AS order_day FROM shop_orders
