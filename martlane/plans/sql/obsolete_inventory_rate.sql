WITH m AS (
    SELECT CAST(date_trunc('month', Date_Updated) AS DATE) AS month,
           CAST(sum(Value_obsoleted) AS BIGINT) AS obsolete_value,
           CASE WHEN count(Available_stock_value) > 0
                THEN CAST(CASE WHEN sum(Available_stock_value) < 0
                               THEN -((-sum(Available_stock_value)) // count(Available_stock_value))
                               ELSE sum(Available_stock_value) // count(Available_stock_value) END AS BIGINT) END AS avg_stock_value
    FROM stock GROUP BY 1
)
SELECT month, obsolete_value, avg_stock_value,
       CASE WHEN avg_stock_value <> 0 THEN CAST(obsolete_value AS DOUBLE) / CAST(avg_stock_value AS DOUBLE) END AS rate
FROM m ORDER BY month ASC NULLS FIRST
