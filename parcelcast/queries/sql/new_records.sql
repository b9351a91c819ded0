SELECT * EXCLUDE (export, is_clean) FROM parsed_orders
WHERE export = 2 AND is_clean AND order_id NOT IN (SELECT order_id FROM clean_orders)
