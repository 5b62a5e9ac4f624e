-- Stock per folded branch and sub-product on each branch's latest snapshot date.
WITH rows AS (
    SELECT *, lower(rtrim(Branch, ' ')) AS b FROM stock
    WHERE Branch IS NOT NULL AND Date_Updated IS NOT NULL
), latest AS (
    SELECT b, max(Date_Updated) AS snapshot_date FROM rows GROUP BY b
)
SELECT min(min(r.Branch)) OVER (PARTITION BY r.b) AS branch,
       min(min(r.Sub_Product)) OVER (PARTITION BY lower(rtrim(r.Sub_Product, ' '))) AS sub_product, l.snapshot_date,
       CAST(sum(r.Available_stock_qty) AS BIGINT) AS stock_units,
       CAST(sum(r.Available_stock_value) AS BIGINT) AS stock_value
FROM rows r JOIN latest l ON r.b = l.b AND r.Date_Updated = l.snapshot_date
GROUP BY r.b, lower(rtrim(r.Sub_Product, ' ')), l.snapshot_date
