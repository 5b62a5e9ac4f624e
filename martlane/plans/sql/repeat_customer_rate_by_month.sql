-- Repeat-customer rate and repeat sales share for every month with rows.
WITH per AS (
    SELECT date_trunc('month', Transaction_date)::DATE AS month,
           lower(rtrim(Customer_Name, ' ')) AS c, count(Customer_Name) AS n, sum(Net_Sales) AS s
    FROM sales WHERE Transaction_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, count(*) FILTER (WHERE n > 1) AS repeat_customers, count(*) AS total_customers,
       CAST(count(*) FILTER (WHERE n > 1) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS customer_pct,
       CAST(sum(s) FILTER (WHERE n > 1) AS BIGINT) AS repeat_net_sales,
       CAST(sum(s) AS BIGINT) AS total_net_sales,
       CASE WHEN sum(s) <> 0
            THEN CAST(sum(s) FILTER (WHERE n > 1) AS DOUBLE) / CAST(sum(s) AS DOUBLE) * 100.0 END AS sales_pct
FROM per GROUP BY month
