SELECT seller.*, geolocation_lat AS seller_lat, geolocation_lng AS seller_lng
FROM (SELECT DISTINCT * FROM sellers) AS seller
LEFT JOIN gold_geolocation ON seller_zip_code_prefix = geolocation_zip_code_prefix
