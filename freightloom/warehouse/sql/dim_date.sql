WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS d
    FROM clean_orders)
SELECT d AS date_sk,
       year(d) AS calendar_year,
       quarter(d) AS calendar_quarter,
       month(d) AS month_numerical,
       rpad(monthname(d), 9, ' ') AS month_name_expanded,
       week(d) AS week_of_year,
       dayofweek(d) AS day_of_week_numerical,
       rpad(dayname(d), 9, ' ') AS day_name,
       isodow(d) >= 6 AS is_weekend_flag,
       strftime(d, '%Y-%m') AS financial_period_code
FROM days
