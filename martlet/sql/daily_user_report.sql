SELECT country, count(*)::BIGINT AS total_users,
       count(*) FILTER (WHERE is_premium)::BIGINT AS premium_users,
       CASE WHEN (count(*)) > 0 THEN ((2 * 1000 * (count(*) FILTER (WHERE is_premium)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS premium_pct
FROM shop_users GROUP BY country
ORDER BY total_users DESC, country NULLS LAST LIMIT 10
