SELECT min(Branch) AS branch, CAST(sum(Available_stock_qty) AS BIGINT) AS stock_units
FROM stock GROUP BY lower(rtrim(Branch, ' '))
ORDER BY stock_units DESC NULLS LAST, branch ASC NULLS FIRST
