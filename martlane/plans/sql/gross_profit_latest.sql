SELECT CAST(sum(Gross_Profit) AS BIGINT) AS gross_profit
FROM sales WHERE Transaction_date = (SELECT max(Transaction_date) FROM sales)
