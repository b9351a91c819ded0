WITH lines AS (
    SELECT *, count(product_category_name) OVER (PARTITION BY order_id, product_category_name) AS frequency
    FROM (SELECT DISTINCT * FROM raw_items)
    LEFT JOIN (SELECT DISTINCT * FROM clean_products) USING (product_id)
), totals AS (
    SELECT
        order_id,
        count(*) AS order_item_count,
        count(DISTINCT seller_id) AS num_sellers,
        count(DISTINCT product_category_name) AS num_unique_categories,
        coalesce(sum(product_weight_g), 0) AS total_weight,
        coalesce(sum(product_length_cm * product_height_cm * product_width_cm), 0) AS total_volume,
        coalesce(sum(freight_value), 0) AS freight_value,
        coalesce(sum(price), 0) AS total_price,
        total_price / count(*) AS avg_product_price,
        coalesce(first(product_category_name ORDER BY frequency DESC, product_category_name), 'unknown')
            AS most_frequent_product_category
    FROM lines
    GROUP BY order_id
)
SELECT
    * EXCLUDE total_price,
    freight_value / order_item_count AS freight_per_item,
    total_weight / order_item_count AS weight_per_item,
    total_volume / order_item_count AS volume_per_item,
    if(num_sellers > 0, order_item_count / num_sellers, NULL) AS items_per_seller,
    if(total_price > 0, freight_value / total_price, NULL) AS freight_ratio,
    if(total_weight > 0, freight_value / total_weight, NULL) AS avg_shipping_cost_per_kg,
    (num_unique_categories > 1)::INT AS is_multi_category_order,
    (round(total_weight, 6) > round(quantile_cont(total_weight, 0.75) OVER (), 6))::INT AS is_heavy_order,
    (round(avg_product_price, 6) > round(quantile_cont(avg_product_price, 0.75) OVER (), 6))::INT AS is_expensive_order
FROM totals
