-- Current reviews left-joined to distinct catalogue rows on exact title.
WITH cur AS (
  SELECT * FROM book_reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
), cat AS (
  SELECT DISTINCT * FROM book_catalog
)
SELECT cur.review_id, cur.Id, cur.Title, cat.authors, cat.categories,
       cat.Title IS NOT NULL AS matched
FROM cur LEFT JOIN cat ON cur.Title = cat.Title
