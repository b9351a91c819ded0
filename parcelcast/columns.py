"""Column name constants shared across modules."""

ORDER_ID = "order_id"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"
ORDER_TIMESTAMPS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
)

CATEGORY = "product_category_name"

DELAY = "delayed_time"
PREDICTED_DELAY = "delayed_time_predicted"
ERROR = "prediction_error"
ABS_ERROR = "prediction_error_abs"

# The forecast for an order whose actual delay is not known yet.
FORECAST = "predicted_delay_days"
