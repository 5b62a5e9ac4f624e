-- Sub-products in classes A (up to 80%), B (up to 95%) and C by cumulative share of net sales.
WITH per AS (
    SELECT min(Sub_Product) AS sub_product, CAST(coalesce(sum(Net_Sales), 0) AS BIGINT) AS net_sales
    FROM sales WHERE Sub_Product IS NOT NULL
    GROUP BY lower(rtrim(Sub_Product, ' '))
), cum AS (
    SELECT sub_product, net_sales,
           CAST(sum(net_sales) OVER (ORDER BY net_sales DESC, sub_product ASC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST((SELECT sum(net_sales) FROM per) AS DOUBLE) AS cum_share
    FROM per
)
SELECT sub_product, net_sales, cum_share,
       CASE WHEN cum_share <= 0.8 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS class
FROM cum
