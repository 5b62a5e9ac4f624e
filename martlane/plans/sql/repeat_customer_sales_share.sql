WITH per AS (
    SELECT lower(rtrim(Customer_Name, ' ')) AS c, count(Customer_Name) AS n, sum(Net_Sales) AS s
    FROM sales WHERE Transaction_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
    GROUP BY 1
), tot AS (
    SELECT CAST(sum(s) FILTER (WHERE n > 1) AS BIGINT) AS repeat_net_sales,
           CAST(sum(s) AS BIGINT) AS total_net_sales
    FROM per
)
SELECT repeat_net_sales, total_net_sales,
       CASE WHEN total_net_sales <> 0
            THEN CAST(repeat_net_sales AS DOUBLE) / CAST(total_net_sales AS DOUBLE) * 100.0 END AS percentage
FROM tot
