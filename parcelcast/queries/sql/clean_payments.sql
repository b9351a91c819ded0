SELECT
    order_id,
    payment_sequential,
    array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(replace(payment_type, '_', ' '), '\pL+|\PL+')], ''
    ) AS payment_type,
    payment_installments,
    if(isnan(payment_value), NULL, payment_value) AS payment_value
FROM order_payments AS raw
WHERE payment_installments IS DISTINCT FROM 0 AND (raw.payment_type = 'not_defined' AND raw.payment_value = 0) IS NOT TRUE
