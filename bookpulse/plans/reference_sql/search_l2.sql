-- Per aspect prompt, the ten raw vectors nearest by squared distance.
WITH v AS (
  SELECT DISTINCT review_id, text_embedding::DOUBLE[] AS e
  FROM review_vectors
  WHERE text_embedding IS NOT NULL AND len(text_embedding) = 32
), p AS (
  SELECT aspect, text_embedding::DOUBLE[] AS q FROM aspect_prompts
), d AS (
  SELECT p.aspect, v.review_id,
         list_sum(list_transform(list_zip(e, q), lambda x: (x[1] - x[2]) * (x[1] - x[2]))) AS distance
  FROM v, p
)
SELECT aspect, rank, review_id, distance
FROM (
  SELECT *, row_number() OVER (PARTITION BY aspect ORDER BY distance, review_id) AS rank FROM d
)
WHERE rank <= 10
