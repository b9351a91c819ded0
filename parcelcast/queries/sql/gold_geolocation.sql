SELECT
    geolocation_zip_code_prefix,
    avg(lat) AS geolocation_lat,
    avg(lng) AS geolocation_lng,
    first(city ORDER BY lat NULLS LAST, lng NULLS LAST, city) FILTER (city IS NOT NULL) AS geolocation_city,
    first(state ORDER BY lat NULLS LAST, lng NULLS LAST, state) FILTER (state IS NOT NULL) AS geolocation_state
FROM (
    SELECT
        geolocation_zip_code_prefix,
        if(isnan(geolocation_lat), NULL, geolocation_lat) AS lat,
        if(isnan(geolocation_lng), NULL, geolocation_lng) AS lng,
        geolocation_city AS city,
        geolocation_state AS state
    FROM geolocation
)
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY ALL
