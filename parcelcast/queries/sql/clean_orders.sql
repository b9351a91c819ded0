SELECT * EXCLUDE (export, is_clean) FROM parsed_orders WHERE export = 1 AND is_clean
