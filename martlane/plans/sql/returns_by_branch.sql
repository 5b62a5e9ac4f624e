-- Returned lines, units and value per folded branch and month against units sold;
-- each branch shows its smallest spelling over all months.
WITH per AS (
    SELECT min(min(Branch)) OVER (PARTITION BY lower(rtrim(Branch, ' '))) AS branch,
           date_trunc('month', Transaction_date)::DATE AS month,
           count(*) FILTER (WHERE Sales_unit < 0) AS return_lines,
           CAST(coalesce(-sum(Sales_unit) FILTER (WHERE Sales_unit < 0), 0) AS BIGINT) AS returned_units,
           CAST(coalesce(sum(Net_Sales) FILTER (WHERE Sales_unit < 0), 0) AS BIGINT) AS returned_net_sales,
           CAST(coalesce(sum(Sales_unit) FILTER (WHERE Sales_unit > 0), 0) AS BIGINT) AS sold_units
    FROM sales WHERE Transaction_date IS NOT NULL
    GROUP BY lower(rtrim(Branch, ' ')), date_trunc('month', Transaction_date)
)
SELECT branch, month, return_lines, returned_units, returned_net_sales, sold_units,
       CASE WHEN sold_units <> 0
            THEN CAST(returned_units AS DOUBLE) / CAST(sold_units AS DOUBLE) END AS return_rate
FROM per
