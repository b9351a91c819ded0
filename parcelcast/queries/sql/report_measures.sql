-- Every non-null value of the measures that reports describe, in long form.
UNPIVOT (
    SELECT
        master.delayed_time::DOUBLE AS delayed_time, delayed_time_predicted, prediction_error, prediction_error_abs,
        sla_promised_days, delivery_time_predicted_days, delivery_time_real_days, sla_deviation_days
    FROM master_orders AS master
    JOIN sla_order_status USING (order_id)
    LEFT JOIN scored_orders USING (order_id)
) ON COLUMNS(*) INTO NAME measure VALUE value
