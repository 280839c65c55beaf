-- Cohort members active in each quarter after their first.
, pq AS (
    SELECT DISTINCT c.customer_unique_id,
           year(f.order_purchase_timestamp) * 4 + quarter(f.order_purchase_timestamp) AS q
    FROM valid_fact f JOIN c_customers c ON f.customer_id = c.customer_id
),
cohorts AS (SELECT customer_unique_id, min(q) AS cq FROM pq GROUP BY 1),
sizes AS (SELECT cq, count(*) AS cohort_size FROM cohorts GROUP BY 1),
cells AS (
    SELECT co.cq, CAST(pq.q - co.cq AS INTEGER) AS quarter_offset, count(*) AS active_customers
    FROM pq JOIN cohorts co USING (customer_unique_id) GROUP BY ALL
)
SELECT CAST((cells.cq - 1) // 4 AS VARCHAR) || '-Q' || CAST(cells.cq - 4 * ((cells.cq - 1) // 4) AS VARCHAR)
           AS cohort_quarter,
       quarter_offset, active_customers, cohort_size
FROM cells JOIN sizes USING (cq)
ORDER BY 1, 2
