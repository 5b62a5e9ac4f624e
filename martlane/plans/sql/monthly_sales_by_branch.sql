-- Monthly lines, units, net sales and profits per distributor and folded branch.
SELECT date_trunc('month', Transaction_date)::DATE AS month, Distributor AS distributor,
       min(min(Branch)) OVER (PARTITION BY lower(rtrim(Branch, ' '))) AS branch, count(*) AS lines, CAST(sum(Sales_unit) AS BIGINT) AS sales_units,
       CAST(sum(Net_Sales) AS BIGINT) AS net_sales, CAST(sum(Gross_Profit) AS BIGINT) AS gross_profit,
       CAST(sum(Net_Profit) AS BIGINT) AS net_profit
FROM sales
GROUP BY date_trunc('month', Transaction_date), Distributor, lower(rtrim(Branch, ' '))
