SELECT 'master' AS population, order_id, delayed_time FROM master_orders
UNION ALL SELECT 'untrimmed', order_id, delayed_time FROM order_delays WHERE export = 1 AND is_clean
