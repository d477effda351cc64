-- Identical posts (reader, time, text) under two or more editions.
WITH cur AS (
  SELECT * FROM book_reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
)
SELECT min(review_id) AS first_review_id, User_id, time,
       count(*) AS reviews,
       list_sort(list(DISTINCT Id)) AS editions
FROM cur
WHERE User_id IS NOT NULL AND text IS NOT NULL AND text <> ''
GROUP BY User_id, time, text
HAVING count(DISTINCT Id) >= 2
