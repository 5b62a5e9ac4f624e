-- Each seller's net-sales rank within each month (ties share a rank) and
-- the rank of the calendar month before.
WITH per AS (
    SELECT date_trunc('month', Transaction_date)::DATE AS month,
           lower(rtrim(Sales_person, ' ')) AS k,
           min(min(Sales_person)) OVER (PARTITION BY lower(rtrim(Sales_person, ' '))) AS sales_person,
           CAST(coalesce(sum(Net_Sales), 0) AS BIGINT) AS net_sales
    FROM sales WHERE Transaction_date IS NOT NULL AND Sales_person IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY net_sales DESC) AS INTEGER) AS rank FROM per
)
SELECT r.month, r.sales_person, r.net_sales, r.rank, p.rank AS prev_rank
FROM ranked r LEFT JOIN ranked p
  ON p.k = r.k AND p.month = CAST(r.month - INTERVAL 1 MONTH AS DATE)
