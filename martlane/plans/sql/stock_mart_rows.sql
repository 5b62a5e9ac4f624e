-- The stock mart's rows: both stock feeds stacked, distributor found in the
-- branch name, product looked up by sub-product, overlong text left out.
WITH stacked AS (
    SELECT 0 AS feed_rank, ITEM_NAME AS Sub_Product, BRANCH AS Branch,
           AVAILABLE_QTY AS Available_stock_qty, AVAILABLE_VALUE AS Available_stock_value,
           EXPDATE AS Exp_date, Date_Updated, Value_obsoleted
    FROM apl_stock_feed
    UNION ALL
    SELECT 1,
           CASE WHEN length(rtrim(Material_Description, ' ')) >= 7
                THEN substr(rtrim(Material_Description, ' '), 1,
                            length(rtrim(Material_Description, ' ')) - 7) END,
           Cabang, Qty_Conv_Unrestricted, Total_Value_Stock_Unrestricted, SLED_BBD,
           Date_Updated, Value_obsoleted
    FROM kftd_stock_feed
), names AS (
    SELECT DISTINCT Distributor AS name FROM distributor_list
    WHERE Distributor IS NOT NULL AND length(Distributor) > 0
), branch_map AS (
    SELECT b.Branch, min(n.name) AS Distributor
    FROM (SELECT DISTINCT Branch FROM stacked WHERE Branch IS NOT NULL) b
    JOIN names n ON contains(lower(b.Branch), lower(n.name))
    GROUP BY b.Branch
), products AS (
    SELECT lower(rtrim(Sub_Product, ' ')) AS k, min(Product) AS Product
    FROM sub_product_list WHERE Sub_Product IS NOT NULL
    GROUP BY 1
), enriched AS (
    SELECT p.Product, s.Sub_Product, s.Branch, m.Distributor,
           s.Available_stock_qty, s.Available_stock_value, s.Exp_date,
           s.Date_Updated, s.Value_obsoleted, s.feed_rank
    FROM stacked s
    LEFT JOIN branch_map m ON s.Branch = m.Branch
    LEFT JOIN products p ON lower(rtrim(s.Sub_Product, ' ')) = p.k
)
SELECT * FROM enriched
WHERE coalesce(length(Product) <= 50, TRUE)
  AND coalesce(length(Sub_Product) <= 50, TRUE)
  AND coalesce(length(Branch) <= 50, TRUE)
  AND coalesce(length(Distributor) <= 50, TRUE)
