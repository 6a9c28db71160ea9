-- What each fact row adds to the totals, beside all its attributes.
SELECT *, if(binary_is_on_time = 1, 1, 0) AS on_time,
       if(binary_is_on_time = 1 AND binary_contains_damage = 0, 1, 0) AS perfect,
       ifnull(shipping_cost, 0) + ifnull(cost_of_goods_sold, 0) AS cost
FROM wide_fact
