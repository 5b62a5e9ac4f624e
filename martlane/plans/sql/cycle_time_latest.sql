SELECT CASE WHEN count(Lead_time) > 0
            THEN CAST(sum(CAST(round(Lead_time * 100) AS BIGINT)) AS DOUBLE) / count(Lead_time) / 100.0 END AS avg_cycle_time
FROM sales
WHERE Transaction_date = (SELECT max(Transaction_date) FROM sales)
