WITH s AS (
    SELECT lower(rtrim(Branch, ' ')) AS k, min(Branch) AS branch,
           CASE WHEN count(Sales_unit) > 0 THEN CAST(sum(Sales_unit) AS DOUBLE) / count(Sales_unit) END AS avg_units_sold
    FROM sales GROUP BY 1
), i AS (
    SELECT lower(rtrim(Branch, ' ')) AS k,
           CASE WHEN count(Available_stock_qty) > 0
                THEN CAST(sum(Available_stock_qty) AS DOUBLE) / count(Available_stock_qty) END AS avg_units_available
    FROM stock WHERE Branch IS NOT NULL GROUP BY 1
)
SELECT s.branch, s.avg_units_sold, i.avg_units_available,
       CASE WHEN i.avg_units_available <> 0 THEN s.avg_units_sold / i.avg_units_available * 30.0 END AS days_of_inventory
FROM s LEFT JOIN i ON s.k = i.k
ORDER BY days_of_inventory DESC NULLS LAST, branch ASC NULLS FIRST
