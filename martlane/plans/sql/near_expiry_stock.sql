-- Latest-snapshot stock per folded branch and sub-product that has expired or
-- expires within 90 days of the snapshot.
WITH rows AS (
    SELECT *, lower(rtrim(Branch, ' ')) AS b FROM stock
    WHERE Branch IS NOT NULL AND Date_Updated IS NOT NULL
), latest AS (
    SELECT b, max(Date_Updated) AS snapshot_date FROM rows GROUP BY b
), cur AS (
    SELECT r.*, date_diff('day', r.Date_Updated, r.Exp_date) AS days_left
    FROM rows r JOIN latest l ON r.b = l.b AND r.Date_Updated = l.snapshot_date
    WHERE r.Exp_date IS NOT NULL
)
SELECT min(min(Branch)) OVER (PARTITION BY b) AS branch,
       min(min(Sub_Product)) OVER (PARTITION BY lower(rtrim(Sub_Product, ' '))) AS sub_product,
       CAST(coalesce(sum(Available_stock_qty) FILTER (WHERE days_left < 0), 0) AS BIGINT) AS expired_units,
       CAST(coalesce(sum(Available_stock_value) FILTER (WHERE days_left < 0), 0) AS BIGINT) AS expired_value,
       CAST(coalesce(sum(Available_stock_qty) FILTER (WHERE days_left >= 0), 0) AS BIGINT) AS near_units,
       CAST(coalesce(sum(Available_stock_value) FILTER (WHERE days_left >= 0), 0) AS BIGINT) AS near_value,
       min(Exp_date) AS earliest_expiry
FROM cur WHERE days_left < 90
GROUP BY b, lower(rtrim(Sub_Product, ' '))
