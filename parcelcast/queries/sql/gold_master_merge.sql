SELECT
    order_id, export AS batch, order_delivered_customer_date, delayed_time, customer_state, seller_id, seller_state,
    product_category_name_english, price, payment_type, review_score
FROM detailed_orders
WHERE is_clean AND delayed_time BETWEEN -3 AND 12 AND (export = 1 OR order_id IN (SELECT order_id FROM new_records))
