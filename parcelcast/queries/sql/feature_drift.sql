WITH sides AS (
    UNPIVOT (
        SELECT
            export, price, freight_value, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
            payment_installments::DOUBLE AS payment_installments, payment_value, delayed_time::DOUBLE AS delayed_time
        FROM detailed_orders
        WHERE is_clean AND delayed_time BETWEEN -3 AND 12
            AND (export = 1 OR order_id NOT IN (SELECT order_id FROM shop_orders))
    ) ON COLUMNS(* EXCLUDE export) INTO NAME feature VALUE value
), shares AS (
    SELECT
        *,
        count(*) FILTER (export = 1) OVER so_far / nullif(count(*) FILTER (export = 1) OVER whole, 0) AS of_history,
        count(*) FILTER (export = 2) OVER so_far / nullif(count(*) FILTER (export = 2) OVER whole, 0) AS of_recent
    FROM sides
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT
    feature,
    count(*) FILTER (export = 1) AS history_count,
    count(*) FILTER (export = 2) AS recent_count,
    avg(value) FILTER (export = 1) AS history_mean,
    avg(value) FILTER (export = 2) AS recent_mean,
    100 * (recent_mean - history_mean) / nullif(history_mean, 0) AS mean_change_pct,
    max(abs(of_history - of_recent)) AS max_cdf_gap
FROM shares
GROUP BY feature
