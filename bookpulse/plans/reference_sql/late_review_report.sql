-- Reviews whose first delivery came more than three days after writing.
WITH first AS (
  SELECT review_id,
         min(loaded_at) AS first_loaded_at,
         arg_min(Id, loaded_at) AS Id,
         arg_min(time, loaded_at) AS time
  FROM book_reviews
  GROUP BY review_id
), timed AS (
  SELECT review_id, Id, first_loaded_at,
         CASE WHEN time > 0 AND time <= epoch(first_loaded_at) THEN time END AS t
  FROM first
)
SELECT review_id, Id, to_timestamp(t) AS review_time, first_loaded_at,
       (epoch_us(first_loaded_at) - t * 1000000) / (86400.0 * 1000000) AS delay_days
FROM timed
WHERE t IS NOT NULL
  AND (epoch_us(first_loaded_at) - t * 1000000) / (86400.0 * 1000000) > 3
