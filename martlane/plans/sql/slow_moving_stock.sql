-- Latest-snapshot stock with units on hand that its branch sold none of in
-- the 90 days up to the snapshot, with the last sale on or before it.
WITH rows AS (
    SELECT *, lower(rtrim(Branch, ' ')) AS b FROM stock
    WHERE Branch IS NOT NULL AND Date_Updated IS NOT NULL
), latest AS (
    SELECT b, max(Date_Updated) AS snapshot_date FROM rows GROUP BY b
), cur AS (
    SELECT r.b, lower(rtrim(r.Sub_Product, ' ')) AS p, min(min(r.Branch)) OVER (PARTITION BY r.b) AS branch,
           min(min(r.Sub_Product)) OVER (PARTITION BY lower(rtrim(r.Sub_Product, ' '))) AS sub_product, l.snapshot_date,
           CAST(sum(r.Available_stock_qty) AS BIGINT) AS stock_units,
           CAST(sum(r.Available_stock_value) AS BIGINT) AS stock_value
    FROM rows r JOIN latest l ON r.b = l.b AND r.Date_Updated = l.snapshot_date
    GROUP BY r.b, lower(rtrim(r.Sub_Product, ' ')), l.snapshot_date
), sold AS (
    SELECT c.b, c.p,
           coalesce(sum(s.Sales_unit) FILTER (
               WHERE s.Transaction_date >= c.snapshot_date - INTERVAL 89 DAY), 0) AS units_90d,
           max(s.Transaction_date) AS last_sale_date
    FROM cur c JOIN sales s
      ON lower(rtrim(s.Branch, ' ')) = c.b AND lower(rtrim(s.Sub_Product, ' ')) = c.p
     AND s.Transaction_date <= c.snapshot_date
    GROUP BY c.b, c.p
)
SELECT c.branch, c.sub_product, c.snapshot_date, c.stock_units, c.stock_value, s.last_sale_date
FROM cur c LEFT JOIN sold s ON s.b = c.b AND s.p = c.p
WHERE c.stock_units > 0 AND coalesce(s.units_90d, 0) = 0
