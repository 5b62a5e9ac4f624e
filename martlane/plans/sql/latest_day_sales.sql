-- Every mart line on the greatest transaction date.
SELECT Transaction_date, Transaction_datetime, Manuf_datetime, Lead_time, Sales_person, Product,
       Sub_Product, Branch, Customer_Name, Distributor, Sales_unit, Net_Sales, Net_Profit, Gross_Profit
FROM sales WHERE Transaction_date = (SELECT max(Transaction_date) FROM sales)
