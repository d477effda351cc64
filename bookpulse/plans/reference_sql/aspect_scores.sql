-- max(0, cosine) of each usable review vector with each aspect prompt.
WITH v AS (
  SELECT DISTINCT review_id, text_embedding::DOUBLE[] AS e
  FROM review_vectors
  WHERE text_embedding IS NOT NULL AND len(text_embedding) = 32
), p AS (
  SELECT aspect, text_embedding::DOUBLE[] AS q FROM aspect_prompts
), s AS (
  SELECT v.review_id, p.aspect,
         CASE WHEN list_dot_product(e, e) = 0 OR list_dot_product(q, q) = 0 THEN 0.0
              ELSE greatest(0.0, list_dot_product(e, q) / (sqrt(list_dot_product(e, e)) * sqrt(list_dot_product(q, q))))
         END AS sim
  FROM v, p
)
SELECT review_id,
       max(sim) FILTER (WHERE aspect = 'plot') AS aspect_plot,
       max(sim) FILTER (WHERE aspect = 'style') AS aspect_style,
       max(sim) FILTER (WHERE aspect = 'pacing') AS aspect_pacing
FROM s
GROUP BY review_id
