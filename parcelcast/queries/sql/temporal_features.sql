SELECT
    order_id,
    dayname(purchased) AS purchase_day_of_week,
    monthname(purchased) AS purchase_month,
    hour(purchased)::INT AS purchase_hour,
    quarter(purchased)::INT AS purchase_quarter,
    if(isodow(purchased) >= 6, 1, 0) AS is_weekend_purchase,
    if(purchase_hour >= 22 OR purchase_hour < 6, 1, 0) AS is_night_purchase,
    if(month(purchased) >= 11, 1, 0) AS is_holiday_season,
    if(approved >= purchased, epoch(approved - purchased) / 86400, NULL) AS days_to_approve,
    if(shipped >= approved, epoch(shipped - approved) / 86400, NULL) AS days_to_carrier,
    if(estimated >= purchased, epoch(estimated - purchased) / 86400, NULL) AS estimated_delivery_days,
    if(estimated >= shipped, epoch(estimated - shipped) / 86400, NULL) AS days_in_transit_estimated,
    if(delivered >= shipped, epoch(delivered - shipped) / 86400, NULL) AS days_in_transit_actual
FROM master_orders
