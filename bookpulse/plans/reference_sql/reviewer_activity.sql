-- Per reader: reviews, editions, mean score, first and last valid time.
WITH cur AS (
  SELECT * FROM book_reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
)
SELECT User_id,
       count(DISTINCT review_id) AS reviews,
       count(DISTINCT Id) AS editions,
       avg(score) AS avg_score,
       min(CASE WHEN time > 0 AND time <= epoch(loaded_at) THEN to_timestamp(time) END) AS first_time,
       max(CASE WHEN time > 0 AND time <= epoch(loaded_at) THEN to_timestamp(time) END) AS last_time
FROM cur
WHERE User_id IS NOT NULL
GROUP BY User_id
