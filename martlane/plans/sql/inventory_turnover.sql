WITH s AS (
    SELECT lower(rtrim(Branch, ' ')) AS k, min(Branch) AS branch,
           CASE WHEN count(Net_Sales) > 0 THEN CAST(sum(Net_Sales) AS DOUBLE) / count(Net_Sales) END AS avg_net_sales
    FROM sales GROUP BY 1
), i AS (
    SELECT lower(rtrim(Branch, ' ')) AS k,
           CASE WHEN count(Available_stock_value) > 0
                THEN CAST(sum(Available_stock_value) AS DOUBLE) / count(Available_stock_value) END AS avg_inventory
    FROM stock WHERE Branch IS NOT NULL GROUP BY 1
)
SELECT s.branch, s.avg_net_sales, i.avg_inventory,
       CASE WHEN i.avg_inventory <> 0 THEN s.avg_net_sales / i.avg_inventory END AS inventory_turnover
FROM s LEFT JOIN i ON s.k = i.k
ORDER BY inventory_turnover DESC NULLS LAST, branch ASC NULLS FIRST
