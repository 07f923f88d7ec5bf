SELECT bracket_order, price_above::DOUBLE AS price_above, price_up_to::DOUBLE AS price_up_to,
       count(app_id) AS app_count, median(min_installs::DOUBLE) AS median_installs
FROM (VALUES (1, 0, 1), (2, 1, 2), (3, 2, 5), (4, 5, 10), (5, 10, 20), (6, 20, NULL)) b(bracket_order, price_above,
             price_up_to)
LEFT JOIN (FROM _archive WHERE marked_paid) ON price > price_above AND coalesce(price <= price_up_to, true)
GROUP BY ALL
