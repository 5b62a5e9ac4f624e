-- The APL sales feed with its two stamps and the signed lead time in hours.
SELECT d AS TRANSACTION_DATE, t AS TRANSACTION_TIME, md AS MANUF_DATE, mt AS MANUF_TIME,
       SALES_PERSON, item AS ITEM_NAME, CUSTOMER_NAME, BRANCH, forecast AS SALES_FORECAST,
       units AS SALES_UNIT, sales_value AS SALES_VALUE, net_sales AS NET_SALES, NET_PROFIT,
       GROSS_PROFIT, transaction_datetime, manuf_datetime, lead_time AS lead_time_update
FROM sales_feed_rows WHERE feed_rank = 0
