SELECT CAST(sum(Net_Profit) AS BIGINT) AS net_profit
FROM sales WHERE Transaction_date BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'
