-- Stock at the end of each month and of the month before, and the units sold
-- in between, for branches with stock rows in both months.
WITH labels AS (
    SELECT 'b' AS kind, lower(rtrim(x, ' ')) AS k, min(x) AS label
    FROM (SELECT Branch AS x FROM sales UNION ALL SELECT Branch FROM stock) GROUP BY 2
    UNION ALL
    SELECT 'p', lower(rtrim(x, ' ')), min(x)
    FROM (SELECT Sub_Product AS x FROM sales UNION ALL SELECT Sub_Product FROM stock) GROUP BY 2
), held AS (
    SELECT lower(rtrim(Branch, ' ')) AS b, lower(rtrim(Sub_Product, ' ')) AS p, date_trunc('month', Date_Updated)::DATE AS month,
           coalesce(sum(Available_stock_qty), 0) AS units
    FROM stock WHERE Branch IS NOT NULL AND Sub_Product IS NOT NULL AND Date_Updated IS NOT NULL GROUP BY 1, 2, 3
), sold AS (
    SELECT lower(rtrim(Branch, ' ')) AS b, lower(rtrim(Sub_Product, ' ')) AS p, date_trunc('month', Transaction_date)::DATE AS month,
           coalesce(sum(Sales_unit), 0) AS units
    FROM sales WHERE Branch IS NOT NULL AND Sub_Product IS NOT NULL AND Transaction_date IS NOT NULL GROUP BY 1, 2, 3
), opening AS (
    SELECT b, p, (month + INTERVAL 1 MONTH)::DATE AS month, units FROM held
), keys AS (
    SELECT b, p, month FROM held UNION SELECT b, p, month FROM opening UNION SELECT b, p, month FROM sold
), joined AS (
    SELECT k.b, k.p, k.month, CAST(coalesce(o.units, 0) AS BIGINT) AS o, CAST(coalesce(h.units, 0) AS BIGINT) AS c,
           CAST(coalesce(s.units, 0) AS BIGINT) AS s
    FROM keys k LEFT JOIN opening o USING (b, p, month) LEFT JOIN held h USING (b, p, month) LEFT JOIN sold s USING (b, p, month)
    WHERE (k.b, k.month) IN (SELECT (b, month) FROM held) AND (k.b, k.month) IN (SELECT (b, month) FROM opening)
)
SELECT b.label, p.label, month, o, c, o - c, s, o - c - s
FROM joined j JOIN labels b ON b.kind = 'b' AND b.k = j.b JOIN labels p ON p.kind = 'p' AND p.k = j.p
