SELECT count(*)::BIGINT AS total_users FROM shop_users
