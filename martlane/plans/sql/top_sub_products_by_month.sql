-- The five sub-products with the most units in each month.
WITH per AS (
    SELECT date_trunc('month', Transaction_date)::DATE AS month,
           min(min(Sub_Product)) OVER (PARTITION BY lower(rtrim(Sub_Product, ' '))) AS sub_product,
           CAST(sum(Sales_unit) AS BIGINT) AS units, CAST(sum(Net_Sales) AS BIGINT) AS net_sales
    FROM sales WHERE Transaction_date IS NOT NULL AND Sub_Product IS NOT NULL
    GROUP BY 1, lower(rtrim(Sub_Product, ' '))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY units DESC NULLS LAST, sub_product ASC) AS rn
    FROM per
)
SELECT month, CAST(rn AS INTEGER) AS rank, sub_product, units, net_sales FROM ranked WHERE rn <= 5
