-- Customers whose last purchase is more than 90 days before the mart's latest date.
WITH ref AS (SELECT max(Transaction_date) AS d FROM sales),
per AS (
    SELECT min(Customer_Name) AS customer, max(Transaction_date) AS last_date,
           CAST(sum(Net_Sales) AS BIGINT) AS lifetime_net_sales
    FROM sales WHERE Customer_Name IS NOT NULL AND Transaction_date IS NOT NULL
    GROUP BY lower(rtrim(Customer_Name, ' '))
)
SELECT customer, last_date, CAST(date_diff('day', last_date, ref.d) AS INTEGER) AS days_inactive,
       lifetime_net_sales
FROM per, ref
WHERE date_diff('day', last_date, ref.d) > 90
