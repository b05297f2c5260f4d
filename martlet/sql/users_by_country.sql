SELECT country, count(*)::BIGINT AS total_users FROM shop_users
GROUP BY country ORDER BY total_users DESC, country NULLS LAST
