-- Lines, units and net sales per distributor and week starting on Monday.
SELECT Distributor AS distributor, date_trunc('week', Transaction_date)::DATE AS week_start,
       count(*) AS lines, CAST(sum(Sales_unit) AS BIGINT) AS sales_units,
       CAST(sum(Net_Sales) AS BIGINT) AS net_sales
FROM sales WHERE Transaction_date IS NOT NULL
GROUP BY 1, 2
