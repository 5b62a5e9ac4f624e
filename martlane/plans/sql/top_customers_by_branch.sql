-- The ten customers with the highest net sales in each folded branch.
WITH per AS (
    SELECT lower(rtrim(Branch, ' ')) AS b, min(Branch) AS branch,
           min(min(Customer_Name)) OVER (PARTITION BY lower(rtrim(Customer_Name, ' '))) AS customer,
           CAST(sum(Net_Sales) AS BIGINT) AS net_sales
    FROM sales WHERE Branch IS NOT NULL AND Customer_Name IS NOT NULL
    GROUP BY lower(rtrim(Branch, ' ')), lower(rtrim(Customer_Name, ' '))
), ranked AS (
    SELECT min(branch) OVER (PARTITION BY b) AS branch, customer, net_sales,
           row_number() OVER (PARTITION BY b ORDER BY net_sales DESC NULLS LAST, customer ASC) AS rn
    FROM per
)
SELECT branch, CAST(rn AS INTEGER) AS rank, customer, net_sales FROM ranked WHERE rn <= 10
