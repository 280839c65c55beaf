-- Review counts, mean score and low-score share by late flag.
, t AS (
    SELECT o.is_late, count(*) AS reviews, sum(r.review_score) AS s,
           count(*) FILTER (WHERE r.review_score <= 2) AS low
    FROM c_reviews r JOIN c_orders o ON r.order_id = o.order_id
    GROUP BY ALL
)
SELECT is_late, reviews, CAST(CAST((sign(s * 100) * sign(reviews) * ((2 * abs(s * 100) + abs(reviews)) // (2 * abs(reviews)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_score,
       CASE WHEN reviews IS NULL OR reviews = 0 THEN NULL ELSE CAST(CAST((sign((low) * 10000) * sign(reviews) * ((2 * abs((low) * 10000) + abs(reviews)) // (2 * abs(reviews)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS low_score_pct
FROM t ORDER BY is_late
