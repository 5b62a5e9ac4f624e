-- Each feed line's source dates and times beside the derived stamps and lead time.
SELECT distributor, d AS transaction_date, t AS transaction_time, md AS manuf_date,
       mt AS manuf_time, transaction_datetime, manuf_datetime, lead_time
FROM sales_feed_rows
