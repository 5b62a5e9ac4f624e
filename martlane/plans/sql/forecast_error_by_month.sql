WITH m AS (
    SELECT CAST(date_trunc('month', Transaction_date) AS DATE) AS month,
           CAST(CAST(sum(Sales_unit) AS BIGINT) AS DOUBLE) AS sales_units,
           CAST(CAST(sum(Forecasted_Sales_unit) AS BIGINT) AS DOUBLE) AS forecast_units
    FROM sales GROUP BY 1
)
SELECT month, sales_units, forecast_units,
       CASE WHEN sales_units <> 0 THEN abs(sales_units - forecast_units) / sales_units * 100.0 END AS mape
FROM m ORDER BY month ASC NULLS FIRST
