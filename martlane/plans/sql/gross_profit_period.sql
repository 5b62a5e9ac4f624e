SELECT CAST(sum(Gross_Profit) AS BIGINT) AS gross_profit
FROM sales WHERE Transaction_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-31'
