-- Folded sub-products of both marts' rows before quarantine that no lookup
-- row resolves, with the rows each affects in sales and in stock.
WITH known AS (
    SELECT DISTINCT lower(rtrim(Sub_Product, ' ')) AS k FROM sub_product_list
    WHERE Sub_Product IS NOT NULL
), stock_items AS (
    SELECT ITEM_NAME AS sp FROM apl_stock_feed
    UNION ALL
    SELECT CASE WHEN length(rtrim(Material_Description, ' ')) >= 7
                THEN substr(rtrim(Material_Description, ' '), 1,
                            length(rtrim(Material_Description, ' ')) - 7) END
    FROM kftd_stock_feed
), s AS (
    SELECT lower(rtrim(item, ' ')) AS k, min(item) AS l, count(*) AS n
    FROM sales_feed_rows WHERE item IS NOT NULL GROUP BY 1
), t AS (
    SELECT lower(rtrim(sp, ' ')) AS k, min(sp) AS l, count(*) AS n
    FROM stock_items WHERE sp IS NOT NULL GROUP BY 1
)
SELECT CASE WHEN s.l IS NULL THEN t.l WHEN t.l IS NULL THEN s.l
            WHEN s.l < t.l THEN s.l ELSE t.l END AS sub_product,
       coalesce(s.n, 0) AS sales_rows, coalesce(t.n, 0) AS stock_rows
FROM s FULL OUTER JOIN t ON s.k = t.k
WHERE coalesce(s.k, t.k) NOT IN (SELECT k FROM known)
