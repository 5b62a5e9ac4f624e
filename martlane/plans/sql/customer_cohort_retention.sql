-- Customers by month of first purchase: active customers and net sales in
-- every later month up to the mart's latest, zeros included.
WITH monthly AS (
    SELECT lower(rtrim(Customer_Name, ' ')) AS k, date_trunc('month', Transaction_date)::DATE AS month,
           coalesce(sum(Net_Sales), 0) AS net
    FROM sales WHERE Customer_Name IS NOT NULL AND Transaction_date IS NOT NULL
    GROUP BY 1, 2
), firsts AS (
    SELECT k, min(month) AS cohort FROM monthly GROUP BY k
), grid AS (
    SELECT c.cohort, c.size, unnest(generate_series(0, date_diff('month', c.cohort, (SELECT max(month) FROM monthly)))) AS since
    FROM (SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort) c
)
SELECT g.cohort, CAST(g.since AS INTEGER), g.size, count(m.k), count(m.k) * CAST(100 AS DOUBLE) / g.size,
       CAST(coalesce(sum(m.net), 0) AS BIGINT)
FROM grid g
LEFT JOIN (SELECT * FROM monthly JOIN firsts USING (k)) m
  ON m.cohort = g.cohort AND date_diff('month', m.cohort, m.month) = g.since
GROUP BY g.cohort, g.since, g.size
