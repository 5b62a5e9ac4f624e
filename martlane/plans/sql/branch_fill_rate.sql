-- Sub-products a branch has sold, and those of them in its latest snapshot.
WITH sold AS (
    SELECT DISTINCT lower(rtrim(Branch, ' ')) AS b, lower(rtrim(Sub_Product, ' ')) AS p
    FROM sales WHERE Branch IS NOT NULL AND Sub_Product IS NOT NULL AND Sales_unit > 0
), latest AS (
    SELECT lower(rtrim(Branch, ' ')) AS b, max(Date_Updated) AS d FROM stock
    WHERE Branch IS NOT NULL AND Date_Updated IS NOT NULL GROUP BY 1
), held AS (
    SELECT l.b, lower(rtrim(s.Sub_Product, ' ')) AS p
    FROM stock s JOIN latest l ON lower(rtrim(s.Branch, ' ')) = l.b AND s.Date_Updated = l.d
    GROUP BY 1, 2 HAVING sum(Available_stock_qty) > 0
)
SELECT (SELECT min(Branch) FROM sales WHERE lower(rtrim(Branch, ' ')) = sold.b), l.d, count(*), count(held.p),
       CASE WHEN l.d IS NOT NULL THEN count(held.p) * CAST(100 AS DOUBLE) / count(*) END
FROM sold LEFT JOIN held ON held.b = sold.b AND held.p = sold.p LEFT JOIN latest l ON l.b = sold.b
GROUP BY sold.b, l.d
