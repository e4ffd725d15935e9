-- Home-market compensations Dec 2023 - Feb 2024 with their customer segment.
SELECT strftime(created_date, '%B') AS month, order_code,
       CASE WHEN contains(experiment_name, 'Acqusition') THEN 'Acquisition'
            WHEN contains(experiment_name, 'Bad CX') THEN 'Bad CX'
            WHEN contains(experiment_name, 'Cat 1') THEN 'Cat 1'
            WHEN contains(experiment_name, 'Cat 2') THEN 'Cat 2'
            WHEN contains(experiment_name, 'Cat 3') THEN 'Cat 3'
            WHEN contains(experiment_name, 'Cat 4') THEN 'Cat 4'
            WHEN contains(experiment_name, 'Subscriber') THEN 'Subscriber'
            WHEN contains(experiment_name, 'Fallback') THEN 'Fallback'
            WHEN contains(experiment_name, 'Churning') THEN 'Churning' END AS customer_category
FROM refund_events
WHERE event_type = 'compensation' AND global_entity_id = 'HOME_BD'
  AND created_date BETWEEN DATE '2023-12-01' AND DATE '2024-02-29'
  AND experiment_name IS NOT NULL AND experiment_id IS NOT NULL
