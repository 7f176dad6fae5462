-- Pairs of products with common buyers.
WITH bought AS (
  SELECT DISTINCT user_id, product_id FROM purchase_log
  WHERE quantity > 0 AND user_id IS NOT NULL AND product_id IS NOT NULL
), buyers AS (
  SELECT product_id, count(*) AS n FROM bought GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS buyers_both
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, a.n AS buyers_a, b.n AS buyers_b, buyers_both,
       buyers_both * (SELECT count(DISTINCT user_id) FROM bought) / (a.n * b.n) AS lift
FROM pairs JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b
