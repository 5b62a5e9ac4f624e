-- Folded branches of the sales and stock marts, with their rows in each and
-- whether they appear in both, only sales or only stock.
WITH s AS (
    SELECT lower(rtrim(Branch, ' ')) AS k, min(Branch) AS l, count(*) AS n
    FROM sales WHERE Branch IS NOT NULL GROUP BY 1
), t AS (
    SELECT lower(rtrim(Branch, ' ')) AS k, min(Branch) AS l, count(*) AS n
    FROM stock WHERE Branch IS NOT NULL GROUP BY 1
)
SELECT CASE WHEN s.l IS NULL THEN t.l WHEN t.l IS NULL THEN s.l
            WHEN s.l < t.l THEN s.l ELSE t.l END AS branch,
       coalesce(s.n, 0) AS sales_rows, coalesce(t.n, 0) AS stock_rows,
       CASE WHEN s.k IS NOT NULL AND t.k IS NOT NULL THEN 'both'
            WHEN s.k IS NOT NULL THEN 'sales_only' ELSE 'stock_only' END AS status
FROM s FULL OUTER JOIN t ON s.k = t.k
