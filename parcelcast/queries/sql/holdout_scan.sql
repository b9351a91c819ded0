SELECT order_id, customer_id, order_status, COLUMNS('_(timestamp|at|date)$'), delayed_time
FROM order_delays
WHERE export = 2 AND delayed_time BETWEEN -3 AND 12 AND order_id NOT IN (SELECT order_id FROM shop_orders)
