-- Failing rows per feed and check over both raw stock feeds: missing dates,
-- negative quantities, quarantined text, failed lookups and repeated rows.
WITH stacked AS (
    SELECT 'APL' AS distributor_feed, ITEM_NAME AS Sub_Product, BRANCH AS Branch,
           AVAILABLE_QTY AS qty, Date_Updated
    FROM apl_stock_feed
    UNION ALL
    SELECT 'KFTD',
           CASE WHEN length(rtrim(Material_Description, ' ')) >= 7
                THEN substr(rtrim(Material_Description, ' '), 1,
                            length(rtrim(Material_Description, ' ')) - 7) END,
           Cabang, Qty_Conv_Unrestricted, Date_Updated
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
    FROM sub_product_list WHERE Sub_Product IS NOT NULL GROUP BY 1
), f AS (
    SELECT s.distributor_feed, s.Date_Updated, s.qty, m.Distributor, p.Product,
           coalesce(length(p.Product) > 50, FALSE) OR coalesce(length(s.Sub_Product) > 50, FALSE)
           OR coalesce(length(s.Branch) > 50, FALSE)
           OR coalesce(length(m.Distributor) > 50, FALSE) AS overlong
    FROM stacked s
    LEFT JOIN branch_map m ON s.Branch = m.Branch
    LEFT JOIN products p ON lower(rtrim(s.Sub_Product, ' ')) = p.k
), c AS (
    SELECT distributor_feed,
           count(*) FILTER (WHERE Date_Updated IS NULL) AS no_date_updated,
           count(*) FILTER (WHERE qty < 0) AS negative_qty,
           count(*) FILTER (WHERE overlong) AS overlong_text,
           count(*) FILTER (WHERE Distributor IS NULL) AS no_distributor,
           count(*) FILTER (WHERE Product IS NULL) AS no_product
    FROM f GROUP BY 1
), reps AS (
    SELECT 'APL' AS distributor_feed,
           (SELECT count(*) FROM apl_stock_feed)
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM apl_stock_feed)) AS repeated_row
    UNION ALL
    SELECT 'KFTD',
           (SELECT count(*) FROM kftd_stock_feed)
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM kftd_stock_feed))
), wide AS (
    SELECT d.distributor_feed AS distributor,
           coalesce(c.no_date_updated, 0) AS no_date_updated,
           coalesce(c.negative_qty, 0) AS negative_qty,
           coalesce(c.overlong_text, 0) AS overlong_text,
           coalesce(c.no_distributor, 0) AS no_distributor,
           coalesce(c.no_product, 0) AS no_product,
           coalesce(r.repeated_row, 0) AS repeated_row
    FROM (SELECT * FROM (VALUES ('APL'), ('KFTD')) v(distributor_feed)) d
    LEFT JOIN c ON c.distributor_feed = d.distributor_feed
    LEFT JOIN reps r ON r.distributor_feed = d.distributor_feed
)
SELECT distributor, 'no_date_updated' AS "check", CAST(no_date_updated AS BIGINT) AS rows FROM wide
UNION ALL SELECT distributor, 'negative_qty', negative_qty FROM wide
UNION ALL SELECT distributor, 'overlong_text', overlong_text FROM wide
UNION ALL SELECT distributor, 'no_distributor', no_distributor FROM wide
UNION ALL SELECT distributor, 'no_product', no_product FROM wide
UNION ALL SELECT distributor, 'repeated_row', repeated_row FROM wide
