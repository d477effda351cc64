-- Latest delivery per review_id.
SELECT review_id, Id, User_id, score, summary, text, loaded_at
FROM book_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
