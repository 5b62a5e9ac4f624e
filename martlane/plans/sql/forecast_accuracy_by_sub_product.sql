-- Weighted error, bias and line-level percentage error of the feeds' forecasts per sub-product.
SELECT min(Sub_Product) AS sub_product, count(*) AS lines,
       CASE WHEN sum(Sales_unit) <> 0
            THEN CAST(sum(abs(Forecasted_Sales_unit - Sales_unit)) AS DOUBLE) * 100.0
                 / CAST(sum(Sales_unit) AS DOUBLE) END AS wape,
       CASE WHEN sum(Sales_unit) <> 0
            THEN CAST(sum(Forecasted_Sales_unit - Sales_unit) AS DOUBLE) * 100.0
                 / CAST(sum(Sales_unit) AS DOUBLE) END AS bias_pct,
       avg(CASE WHEN Sales_unit <> 0
                THEN CAST(abs(Forecasted_Sales_unit - Sales_unit) AS DOUBLE)
                     / CAST(abs(Sales_unit) AS DOUBLE) * 100.0 END) AS line_mape
FROM sales WHERE Sales_unit IS NOT NULL AND Forecasted_Sales_unit IS NOT NULL
GROUP BY lower(rtrim(Sub_Product, ' '))
