-- Customers with lines through both distributors, lines and net sales through each.
SELECT min(Customer_Name) AS customer,
       count(*) FILTER (WHERE Distributor = 'APL') AS apl_lines,
       count(*) FILTER (WHERE Distributor = 'KFTD') AS kftd_lines,
       CAST(sum(Net_Sales) FILTER (WHERE Distributor = 'APL') AS BIGINT) AS apl_net_sales,
       CAST(sum(Net_Sales) FILTER (WHERE Distributor = 'KFTD') AS BIGINT) AS kftd_net_sales
FROM sales WHERE Customer_Name IS NOT NULL
GROUP BY lower(rtrim(Customer_Name, ' '))
HAVING count(*) FILTER (WHERE Distributor = 'APL') > 0
   AND count(*) FILTER (WHERE Distributor = 'KFTD') > 0
