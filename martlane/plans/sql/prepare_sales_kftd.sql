-- The KFTD sales feed with pack suffixes stripped, its two stamps and the lead time.
SELECT d AS POSTING_DATE, t AS POSTING_TIME, md AS MANUFACTURING_DATE, mt AS MANUFACTURING_TIME,
       SALES_PERSON, item AS ITEM_NAME, CUSTOMER_NAME, BRANCH, forecast AS FORECAST_SALES_UNIT,
       units AS SALES_UNITS, net_sales AS SALES_VALUE, NET_PROFIT, GROSS_PROFIT,
       transaction_datetime, manuf_datetime, lead_time AS lead_time_update
FROM sales_feed_rows WHERE feed_rank = 1
