-- Profile name unless null or empty, then the reviewer id.
SELECT review_id, coalesce(nullif(profileName, ''), User_id) AS display_name
FROM book_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
