SELECT customer.*, geolocation_lat AS customer_lat, geolocation_lng AS customer_lng
FROM (SELECT DISTINCT * FROM customers) AS customer
LEFT JOIN gold_geolocation ON customer_zip_code_prefix = geolocation_zip_code_prefix
