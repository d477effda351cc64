-- Satisfied (>= 4) and extreme (<= 2 or >= 4) flags as 0/1, null for null.
SELECT review_id,
       CASE WHEN score IS NULL THEN NULL WHEN score >= 4 THEN 1.0 ELSE 0.0 END AS is_positive,
       CASE WHEN score IS NULL THEN NULL WHEN score <= 2 OR score >= 4 THEN 1.0 ELSE 0.0 END AS is_extreme
FROM book_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
