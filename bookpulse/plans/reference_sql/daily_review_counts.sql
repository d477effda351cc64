-- Per UTC day of valid review time: reviews first delivered at most three
-- days after the day ends, and those delivered later.  Days are counted
-- from epoch seconds, so the result does not depend on a session time zone.
WITH valid AS (
  SELECT review_id, loaded_at, time // 86400 AS day_no
  FROM book_reviews
  WHERE time > 0 AND time <= epoch(loaded_at)
), first AS (
  SELECT day_no, review_id, min(loaded_at) AS arrival FROM valid GROUP BY day_no, review_id
)
SELECT strftime(DATE '1970-01-01' + CAST(day_no AS INTEGER), '%Y-%m-%d') AS day,
       count(*) FILTER (WHERE epoch(arrival) <= (day_no + 4) * 86400) AS reviews,
       count(*) FILTER (WHERE epoch(arrival) > (day_no + 4) * 86400) AS late_reviews
FROM first
GROUP BY day_no
