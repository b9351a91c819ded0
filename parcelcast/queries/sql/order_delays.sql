-- Each order once per export, with short names for its times.
SELECT DISTINCT
    *,
    order_purchase_timestamp AS purchased,
    order_approved_at AS approved,
    order_delivered_carrier_date AS shipped,
    order_delivered_customer_date AS delivered,
    order_estimated_delivery_date AS estimated,
    date_diff('second', estimated, delivered) / 86400 AS delay_days,
    floor(delay_days)::BIGINT AS delayed_time
FROM parsed_orders
