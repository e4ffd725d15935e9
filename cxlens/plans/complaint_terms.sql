-- Log odds of each word in comments of unhappy against happy customers, per market.
WITH c AS (
    SELECT global_entity_id AS m, csat_score::DOUBLE AS score, customer_comments AS comment FROM csat_responses
    UNION ALL
    SELECT global_entity_id, avg_rating, rating_comments FROM (SELECT DISTINCT * FROM order_ratings WHERE is_active)
), w AS (
    SELECT m, score <= 2 AS unhappy, list_distinct(regexp_extract_all(lower(comment), '[\p{L}\p{M}\p{Nd}]+')) AS words
    FROM c WHERE score <= 2 OR score >= 4
), total AS (
    SELECT m, count(*) FILTER (unhappy) AS u, count(*) FILTER (NOT unhappy) AS h FROM w WHERE len(words) > 0 GROUP BY 1
), n AS (
    SELECT m, word, count(*) FILTER (unhappy) AS nu, count(*) FILTER (NOT unhappy) AS nh
    FROM (SELECT m, unhappy, unnest(words) AS word FROM w) GROUP BY 1, 2
)
SELECT m AS global_entity_id, word, nu AS unhappy_comments, nh AS happy_comments,
       ln((nu + 0.5::DOUBLE) / (u - nu + 0.5::DOUBLE)) - ln((nh + 0.5::DOUBLE) / (h - nh + 0.5::DOUBLE)) AS weight
FROM n JOIN total USING (m)
