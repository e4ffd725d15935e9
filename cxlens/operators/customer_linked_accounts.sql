-- Associated-account count from the 2024-03-12 snapshot of home-market profiles.
SELECT code AS customer_code,
       max(list_filter(snapshots, lambda s: s.snapshot_date_utc = DATE '2024-03-12')[1].associated_customer_count)
         AS associated_customer_count
FROM customer_profiles
WHERE global_entity_id = 'HOME_BD'
  AND len(list_filter(snapshots, lambda s: s.snapshot_date_utc = DATE '2024-03-12')) > 0
GROUP BY code
