-- Stock rows and value per snapshot month, distributor and remaining shelf-life bucket.
WITH b AS (
    SELECT date_trunc('month', Date_Updated)::DATE AS month, Distributor, Available_stock_value,
           CASE WHEN Exp_date IS NULL THEN 'unknown'
                WHEN date_diff('day', Date_Updated, Exp_date) < 0 THEN 'expired'
                WHEN date_diff('day', Date_Updated, Exp_date) <= 90 THEN '0-90'
                WHEN date_diff('day', Date_Updated, Exp_date) <= 180 THEN '91-180'
                WHEN date_diff('day', Date_Updated, Exp_date) <= 365 THEN '181-365'
                ELSE 'over_365' END AS bucket
    FROM stock WHERE Date_Updated IS NOT NULL
)
SELECT month, Distributor AS distributor, bucket, count(*) AS rows,
       CAST(sum(Available_stock_value) AS BIGINT) AS stock_value
FROM b GROUP BY 1, 2, 3
