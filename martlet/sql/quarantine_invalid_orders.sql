SELECT order_id,
       CASE WHEN amount < 0 THEN 'bad_amount'
            WHEN currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'RUB') THEN 'bad_currency'
            WHEN status IS NOT NULL AND status NOT IN ('completed', 'pending', 'refunded', 'cancelled')
                THEN 'bad_status'
            WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL)
                THEN 'orphan_user'
       END AS reason
FROM shop_orders
WHERE amount < 0
   OR (currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'RUB'))
   OR (status IS NOT NULL AND status NOT IN ('completed', 'pending', 'refunded', 'cancelled'))
   OR (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL))
