SELECT order_id, seller.* EXCLUDE seller_id
FROM master_orders
LEFT JOIN (
    SELECT
        seller_id,
        avg(delayed_time) AS seller_avg_delay,
        stddev_samp(delayed_time) AS seller_std_delay,
        median(delayed_time) AS seller_median_delay,
        count(*) AS seller_order_count,
        avg(freight_value) AS seller_avg_freight,
        avg(price) AS seller_avg_price,
        avg((delayed_time > 0)::INT) AS seller_delay_rate
    FROM master_orders
    GROUP BY seller_id
) AS seller USING (seller_id)
