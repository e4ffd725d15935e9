-- Distinct active commented home-market ratings of orders since 2024-03-08.
SELECT DISTINCT order_date, rating_date, order_id, vendor_code, vendor_name, chain_code, chain_name,
       business_type_apac, expedition_type, avg_rating, restaurant_food_rating, vendor_delivery_rating,
       quality_rating, service_rating, rider_rating, packaging_rating, status_code, rating_comments
FROM order_ratings
WHERE global_entity_id = 'HOME_BD' AND order_date >= DATE '2024-03-08' AND is_active
  AND rating_comments IS NOT NULL AND rating_comments <> ''
