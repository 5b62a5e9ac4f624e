SELECT min(Branch) AS branch, CAST(sum(Net_Sales) AS BIGINT) AS net_sales,
       CASE WHEN (SELECT sum(Net_Sales) FROM sales) <> 0
            THEN CAST(sum(Net_Sales) AS DOUBLE) * 100.0 / CAST((SELECT sum(Net_Sales) FROM sales) AS DOUBLE) END AS percentage
FROM sales GROUP BY lower(rtrim(Branch, ' '))
ORDER BY net_sales DESC NULLS LAST, branch ASC NULLS FIRST
