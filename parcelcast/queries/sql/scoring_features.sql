WITH records AS (
    SELECT
        seller_id, customer_state, product_category_name, seller_state,
        avg(delayed_time) AS avg_delay,
        avg((delayed_time > 0)::INT) AS delay_rate,
        count(*) AS order_count,
        median(shipping_distance_km) AS typical_km,
        list_avg((list(delayed_time ORDER BY purchased DESC, order_id DESC) FILTER (purchased IS NOT NULL))[:30])
            AS rolling,
        CASE grouping(seller_id, customer_state, product_category_name, seller_state)
            WHEN 11 THEN 'state' WHEN 15 THEN 'all'
        END AS level
    FROM master_orders
    GROUP BY GROUPING SETS (seller_id, customer_state, product_category_name, (customer_state, seller_state), ())
), found AS (
    SELECT
        order_id, price, freight_value, product_weight_g, payment_installments,
        coalesce(shipping_distance_km, everyone.typical_km) AS distance_km,
        seller.avg_delay AS seller_avg_delay,
        seller.delay_rate AS seller_delay_rate,
        seller.order_count AS seller_order_count,
        state.avg_delay AS state_avg_delay,
        category.avg_delay AS category_avg_delay,
        route.avg_delay AS route_avg_delay,
        seller.rolling AS seller_delay_rolling_30d,
        state.rolling AS state_delay_rolling_30d,
        category.rolling AS category_delay_rolling_30d,
        everyone.rolling AS global_delay_rolling_30d
    FROM detailed_orders AS recent
    LEFT JOIN records AS seller ON seller.seller_id = recent.seller_id
    LEFT JOIN records AS state ON state.customer_state = recent.customer_state AND state.level = 'state'
    LEFT JOIN records AS category ON category.product_category_name = recent.product_category_name
    LEFT JOIN records AS route
        ON route.customer_state = recent.customer_state AND route.seller_state = recent.seller_state
    LEFT JOIN records AS everyone ON everyone.level = 'all'
    WHERE export = 2
)
SELECT
    order_id,
    coalesce(COLUMNS(* EXCLUDE (order_id, filled_count)), 0)::DOUBLE,
    filled_count
FROM (SELECT *, (15 - list_count([*COLUMNS(* EXCLUDE order_id)]))::INT AS filled_count FROM found)
