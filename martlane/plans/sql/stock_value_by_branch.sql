SELECT min(Branch) AS branch, CAST(sum(Available_stock_value) AS BIGINT) AS stock_value
FROM stock GROUP BY lower(rtrim(Branch, ' '))
ORDER BY stock_value DESC NULLS LAST, branch ASC NULLS FIRST
