-- Stock units and value per distributor and snapshot month, with the change
-- in value against the calendar month before.
WITH m AS (
    SELECT Distributor, date_trunc('month', Date_Updated)::DATE AS month,
           CAST(coalesce(sum(Available_stock_qty), 0) AS BIGINT) AS stock_units,
           CAST(coalesce(sum(Available_stock_value), 0) AS BIGINT) AS stock_value
    FROM stock WHERE Date_Updated IS NOT NULL GROUP BY 1, 2
)
SELECT m.Distributor AS distributor, m.month, m.stock_units, m.stock_value,
       m.stock_value - p.stock_value AS change_value
FROM m LEFT JOIN m p
  ON p.Distributor IS NOT DISTINCT FROM m.Distributor
 AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
