SELECT
    order_id,
    count(*) FILTER (age <= 7) AS known_orders_7d,
    count(*) FILTER (age <= 30) AS known_orders_30d,
    count(*) FILTER (age <= 90) AS known_orders_90d,
    avg(delay) FILTER (age <= 7) AS known_avg_delay_7d,
    avg(delay) FILTER (age <= 30) AS known_avg_delay_30d,
    avg(delay) FILTER (age <= 90) AS known_avg_delay_90d
FROM (
    SELECT this.order_id, other.delayed_time AS delay, epoch(this.purchased - other.delivered) / 86400 AS age
    FROM master_orders AS this
    LEFT JOIN master_orders AS other
        ON other.seller_id = this.seller_id AND other.order_id <> this.order_id AND other.delivered < this.purchased
)
GROUP BY order_id
