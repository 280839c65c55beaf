-- Hours from review creation to answer, per score.
, t AS (
    SELECT review_score,
           (epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0 AS hours
    FROM c_reviews
    WHERE review_answer_timestamp IS NOT NULL AND review_creation_date IS NOT NULL
)
SELECT review_score, count(*) AS reviews, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM t GROUP BY review_score ORDER BY review_score
