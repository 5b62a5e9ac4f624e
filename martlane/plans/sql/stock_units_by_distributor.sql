SELECT min(Distributor) AS distributor, CAST(sum(Available_stock_qty) AS BIGINT) AS stock_units
FROM stock GROUP BY lower(rtrim(Distributor, ' '))
