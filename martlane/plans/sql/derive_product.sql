-- Each distinct sub-product (exact) with its product, the text before the first space.
SELECT DISTINCT Sub_Product AS sub_product,
       CASE WHEN Sub_Product IS NULL THEN NULL
            WHEN strpos(Sub_Product, ' ') = 0 THEN Sub_Product
            ELSE substr(Sub_Product, 1, strpos(Sub_Product, ' ') - 1) END AS product
FROM sales
