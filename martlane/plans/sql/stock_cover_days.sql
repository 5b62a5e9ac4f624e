-- Days of sales the latest stock covers per folded branch and sub-product,
-- from the units sold in the 90 days up to the snapshot.
WITH rows AS (
    SELECT *, lower(rtrim(Branch, ' ')) AS b FROM stock
    WHERE Branch IS NOT NULL AND Date_Updated IS NOT NULL
), latest AS (
    SELECT b, max(Date_Updated) AS snapshot_date FROM rows GROUP BY b
), cur AS (
    SELECT r.b, lower(rtrim(r.Sub_Product, ' ')) AS p, min(min(r.Branch)) OVER (PARTITION BY r.b) AS branch,
           min(min(r.Sub_Product)) OVER (PARTITION BY lower(rtrim(r.Sub_Product, ' '))) AS sub_product, l.snapshot_date,
           CAST(sum(r.Available_stock_qty) AS BIGINT) AS stock_units
    FROM rows r JOIN latest l ON r.b = l.b AND r.Date_Updated = l.snapshot_date
    GROUP BY r.b, lower(rtrim(r.Sub_Product, ' ')), l.snapshot_date
), sold AS (
    SELECT c.b, c.p, CAST(coalesce(sum(s.Sales_unit), 0) AS BIGINT) AS units_90d
    FROM cur c JOIN sales s
      ON lower(rtrim(s.Branch, ' ')) = c.b AND lower(rtrim(s.Sub_Product, ' ')) = c.p
     AND s.Transaction_date BETWEEN c.snapshot_date - INTERVAL 89 DAY AND c.snapshot_date
    GROUP BY c.b, c.p
)
SELECT c.branch, c.sub_product, c.snapshot_date, c.stock_units,
       coalesce(s.units_90d, 0) AS units_90d,
       CAST(coalesce(s.units_90d, 0) AS DOUBLE) / 90.0 AS daily_units,
       CASE WHEN coalesce(s.units_90d, 0) > 0 AND c.stock_units IS NOT NULL
            THEN CAST(c.stock_units AS DOUBLE) / (CAST(s.units_90d AS DOUBLE) / 90.0) END AS cover_days
FROM cur c LEFT JOIN sold s ON s.b = c.b AND s.p = c.p
