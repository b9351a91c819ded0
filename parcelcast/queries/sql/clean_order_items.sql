SELECT * REPLACE (
    CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S')
    END AS shipping_limit_date
)
FROM raw_items
