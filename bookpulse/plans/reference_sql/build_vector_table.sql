-- Raw vectors of exactly 32 values, one row per review.
SELECT DISTINCT review_id, Id, text_embedding
FROM review_vectors
WHERE text_embedding IS NOT NULL AND len(text_embedding) = 32
