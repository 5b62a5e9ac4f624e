-- Per folded customer name: first and last date, active days, lines, net
-- sales, distributors and folded branches.
SELECT min(Customer_Name) AS customer, min(Transaction_date) AS first_date,
       max(Transaction_date) AS last_date, count(DISTINCT Transaction_date) AS active_days,
       count(*) AS lines, CAST(sum(Net_Sales) AS BIGINT) AS net_sales,
       count(DISTINCT Distributor) AS distributors,
       count(DISTINCT lower(rtrim(Branch, ' '))) AS branches
FROM sales WHERE Customer_Name IS NOT NULL
GROUP BY lower(rtrim(Customer_Name, ' '))
