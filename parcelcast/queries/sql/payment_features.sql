WITH payments AS (
    SELECT *, count(payment_type) OVER (PARTITION BY order_id, payment_type) AS frequency
    FROM (SELECT DISTINCT * FROM clean_payments)
), totals AS (
    SELECT
        order_id,
        coalesce(sum(payment_value), 0) AS payment_value,
        max(coalesce(payment_installments, 0)) AS payment_installments,
        coalesce(first(payment_type ORDER BY frequency DESC, payment_type), 'unknown') AS payment_type,
        count(DISTINCT payment_type) AS num_payment_methods,
        max(if(payment_type = 'Boleto', 1, 0)) AS payment_delay_risk
    FROM payments
    GROUP BY order_id
)
SELECT
    *,
    (num_payment_methods > 1)::INT AS has_multiple_payment_methods,
    if(payment_value > 0, payment_installments / payment_value, NULL) AS installment_ratio,
    (round(payment_value, 6) >= round(quantile_cont(payment_value, 0.9) OVER (), 6))::INT AS is_high_value_order
FROM totals
