-- Current version of every review (greatest loaded_at), its delivery count
-- and its review time when 0 < time and not after loaded_at.
SELECT review_id, Id, Title, Price, User_id, profileName, score, summary, text,
       CASE WHEN time > 0 AND time <= epoch(loaded_at) THEN to_timestamp(time) END AS review_time,
       loaded_at,
       deliveries
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS version,
         count(*) OVER (PARTITION BY review_id) AS deliveries
  FROM book_reviews
)
WHERE version = 1
