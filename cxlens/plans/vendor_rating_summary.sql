-- Weekly rating counts and mean scores per home-market vendor.
WITH r AS (
  SELECT DISTINCT order_date, rating_date, order_id, vendor_code, vendor_name, chain_code, chain_name,
         business_type_apac, expedition_type, avg_rating, restaurant_food_rating, vendor_delivery_rating,
         quality_rating, service_rating, rider_rating, packaging_rating, status_code, rating_comments
  FROM order_ratings WHERE global_entity_id = 'HOME_BD' AND is_active
)
SELECT vendor_code, CAST(date_trunc('week', order_date) AS DATE) AS week_start, count(*) AS ratings,
       count(CASE WHEN rating_comments IS NOT NULL AND rating_comments <> '' THEN 1 END) AS commented,
       CAST(CAST(sum(CAST(avg_rating AS DECIMAL(38,9))) AS VARCHAR) AS DOUBLE) / nullif(count(avg_rating), 0) AS mean_avg_rating,
       CAST(CAST(sum(CAST(rider_rating AS DECIMAL(38,9))) AS VARCHAR) AS DOUBLE) / nullif(count(rider_rating), 0) AS mean_rider_rating
FROM r GROUP BY ALL
