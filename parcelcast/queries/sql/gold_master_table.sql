SELECT
    order_id, customer_id, order_status, COLUMNS('^order_.*_(timestamp|at|date)$'),
    customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
    order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
    product_category_name, product_category_name_english,
    product_weight_g, product_length_cm, product_height_cm, product_width_cm,
    seller_zip_code_prefix, seller_city, seller_state,
    payment_sequential, payment_type, payment_installments, payment_value,
    review_id, review_score, delayed_time
FROM master_orders
