-- The sales mart's rows: mapped feed rows, minus rows with overlong text.
WITH mapped AS (
    SELECT d AS Transaction_date, md AS Manuf_date,
           transaction_datetime AS Transaction_datetime, manuf_datetime AS Manuf_datetime,
           lead_time AS Lead_time, SALES_PERSON AS Sales_person,
           CASE WHEN item IS NULL THEN NULL
                WHEN strpos(item, ' ') = 0 THEN item
                ELSE substr(item, 1, strpos(item, ' ') - 1) END AS Product,
           item AS Sub_Product, BRANCH AS Branch, CUSTOMER_NAME AS Customer_Name,
           distributor AS Distributor, forecast AS Forecasted_Sales_unit,
           units AS Sales_unit, sales_value AS Sales_value, CAST(NULL AS BIGINT) AS Discount,
           net_sales AS Net_Sales, NET_PROFIT AS Net_Profit, GROSS_PROFIT AS Gross_Profit,
           feed_rank
    FROM sales_feed_rows
)
SELECT * FROM mapped
WHERE coalesce(length(Customer_Name) <= 100, TRUE)
  AND coalesce(length(Sales_person) <= 50, TRUE)
  AND coalesce(length(Product) <= 50, TRUE)
  AND coalesce(length(Sub_Product) <= 50, TRUE)
  AND coalesce(length(Branch) <= 50, TRUE)
  AND coalesce(length(Distributor) <= 50, TRUE)
