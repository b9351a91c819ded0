SELECT order_id, delayed_time, COLUMNS(* EXCLUDE (order_id, delayed_time))::DOUBLE
FROM (
    SELECT *
    FROM (
        SELECT
            order_id, delayed_time, price, freight_value,
            product_weight_g, product_length_cm, product_height_cm, product_width_cm,
            payment_installments, payment_value
        FROM master_orders
    )
    JOIN distance_features USING (order_id)
    JOIN seller_history USING (order_id)
    JOIN group_history USING (order_id)
    JOIN seller_rolling_delay USING (order_id)
    JOIN state_category_rolling_delay USING (order_id)
    JOIN global_rolling_delay USING (order_id)
)
