-- Encoder input: first 140 characters of the raw text, '' for null.
SELECT review_id, substr(coalesce(text, ''), 1, 140) AS encoder_text
FROM book_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
