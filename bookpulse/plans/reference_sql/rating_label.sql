-- Star score as negativo (<= 2), neutro (3) or positivo.
SELECT review_id,
       CASE WHEN score IS NULL THEN NULL
            WHEN score <= 2 THEN 'negativo'
            WHEN score = 3 THEN 'neutro'
            ELSE 'positivo' END AS sentiment_score
FROM book_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
