SELECT * FROM products
WHERE product_category_name IS NOT NULL AND NOT isnan(COLUMNS('_(g|cm)$')) AND product_weight_g <> 0
