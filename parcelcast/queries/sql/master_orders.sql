SELECT * FROM detailed_orders WHERE export = 1 AND is_clean AND delayed_time BETWEEN -3 AND 12
