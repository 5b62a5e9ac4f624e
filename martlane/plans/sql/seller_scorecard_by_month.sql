-- Sums, margins and net-sales rank of each seller and month, with the smallest
-- roster name of the seller's code.
WITH rows AS (
    SELECT *, lower(rtrim(Sales_person, ' ')) AS k, date_trunc('month', Transaction_date)::DATE AS month
    FROM sales WHERE Sales_person IS NOT NULL
), per AS (
    SELECT month, k, CAST(coalesce(sum(Sales_unit), 0) AS BIGINT) AS units, CAST(coalesce(sum(Net_Sales), 0) AS BIGINT) AS net,
           CAST(coalesce(sum(Gross_Profit), 0) AS BIGINT) AS gross, CAST(coalesce(sum(Net_Profit), 0) AS BIGINT) AS profit
    FROM rows WHERE month IS NOT NULL GROUP BY 1, 2
)
SELECT p.month, (SELECT min(r.Sales_person) FROM rows r WHERE r.k = p.k),
       (SELECT min(e.EMPLOYEE_NAME) FROM employee_roster e WHERE lower(rtrim(e.EMPLOYEE_CODE, ' ')) = p.k),
       units, net, gross, profit,
       CASE WHEN net <> 0 THEN CAST(gross AS DOUBLE) * 100 / net END, CASE WHEN net <> 0 THEN CAST(profit AS DOUBLE) * 100 / net END,
       CAST(rank() OVER (PARTITION BY p.month ORDER BY net DESC) AS INTEGER)
FROM per p
