SELECT CAST(sum(Net_Profit) AS BIGINT) AS net_profit
FROM sales WHERE Transaction_date = (SELECT max(Transaction_date) FROM sales)
