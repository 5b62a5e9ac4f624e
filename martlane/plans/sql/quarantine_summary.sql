-- Rows left out of each mart for overlong text, per feed and column.
WITH products AS (
    SELECT lower(rtrim(Sub_Product, ' ')) AS k, min(Product) AS Product FROM sub_product_list GROUP BY 1
), stocked AS (
    SELECT 'APL' AS feed, ITEM_NAME AS item, BRANCH AS branch FROM apl_stock_feed
    UNION ALL
    SELECT 'KFTD', CASE WHEN length(rtrim(Material_Description, ' ')) >= 7
                        THEN left(rtrim(Material_Description, ' '), length(rtrim(Material_Description, ' ')) - 7) END, Cabang
    FROM kftd_stock_feed
), texts AS (
    SELECT 'sales' AS mart, distributor AS feed, 'Customer_Name' AS name, CUSTOMER_NAME AS value, 100 AS most FROM sales_feed_rows
    UNION ALL SELECT 'sales', distributor, 'Sales_person', SALES_PERSON, 50 FROM sales_feed_rows
    UNION ALL SELECT 'sales', distributor, 'Product', split_part(item, ' ', 1), 50 FROM sales_feed_rows
    UNION ALL SELECT 'sales', distributor, 'Sub_Product', item, 50 FROM sales_feed_rows
    UNION ALL SELECT 'sales', distributor, 'Branch', BRANCH, 50 FROM sales_feed_rows
    UNION ALL SELECT 'stock', feed, 'Sub_Product', item, 50 FROM stocked
    UNION ALL SELECT 'stock', feed, 'Branch', branch, 50 FROM stocked
    UNION ALL SELECT 'stock', feed, 'Product', p.Product, 50 FROM stocked JOIN products p ON p.k = lower(rtrim(item, ' '))
)
SELECT mart, feed, name, count(*) FROM texts WHERE length(value) > most GROUP BY mart, feed, name
