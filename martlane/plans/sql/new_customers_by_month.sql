-- Per month: customers in their first month and returning ones, with their net sales.
WITH r AS (
    SELECT lower(rtrim(Customer_Name, ' ')) AS c,
           date_trunc('month', Transaction_date)::DATE AS month, Net_Sales
    FROM sales WHERE Customer_Name IS NOT NULL AND Transaction_date IS NOT NULL
), first_month AS (
    SELECT c, min(month) AS m FROM r GROUP BY c
), per AS (
    SELECT r.month, r.c, coalesce(sum(r.Net_Sales), 0) AS s, min(f.m) = r.month AS is_new
    FROM r JOIN first_month f ON r.c = f.c
    GROUP BY r.month, r.c
)
SELECT month, count(*) FILTER (WHERE is_new) AS new_customers,
       count(*) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(coalesce(sum(s) FILTER (WHERE is_new), 0) AS BIGINT) AS new_net_sales,
       CAST(coalesce(sum(s) FILTER (WHERE NOT is_new), 0) AS BIGINT) AS returning_net_sales
FROM per GROUP BY month
