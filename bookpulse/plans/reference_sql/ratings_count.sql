-- Joined review rows per edition, catalogue fan-out and misses included.
WITH cur AS (
  SELECT * FROM book_reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
), cat AS (
  SELECT DISTINCT * FROM book_catalog
)
SELECT cur.Id, count(*) AS ratingsCount
FROM cur LEFT JOIN cat ON cur.Title = cat.Title
GROUP BY cur.Id
