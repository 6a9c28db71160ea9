WITH statuses AS (
    SELECT DISTINCT order_id, changed_at, change_seq, lower(trim(order_status, ' ')) AS order_status
    FROM order_changes WHERE order_id IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_seq) AS place,
           row_number() OVER (PARTITION BY order_id, order_status ORDER BY changed_at, change_seq)
               AS among_equals
    FROM statuses),
runs AS (
    SELECT order_id, order_status, count(*) AS changes, min(changed_at) AS valid_from,
           min(place) AS first_place
    FROM numbered GROUP BY order_id, order_status, place - among_equals)
SELECT order_id, row_number() OVER in_order AS period_no, order_status, changes, valid_from,
       lead(valid_from) OVER in_order AS valid_to,
       (epoch_us(valid_to) - epoch_us(valid_from)) // 1000000 AS seconds_in_status
FROM runs
WINDOW in_order AS (PARTITION BY order_id ORDER BY first_place)
