-- Surplus units lined up against missing units, per distributor and sub-product.
WITH rows AS (
    SELECT *, lower(rtrim(Branch, ' ')) AS b, lower(rtrim(Sub_Product, ' ')) AS p FROM stock
), branches AS (
    SELECT b, min(Branch) AS label, min(Distributor) AS distributor, max(Date_Updated) AS day FROM rows
    WHERE b IS NOT NULL GROUP BY b
), held AS (
    SELECT r.b, r.p, sum(r.Available_stock_qty) AS units FROM rows r JOIN branches l ON l.b = r.b AND l.day = r.Date_Updated
    WHERE r.p IS NOT NULL AND coalesce(r.Exp_date >= l.day, TRUE) GROUP BY 1, 2
), sold AS (
    SELECT l.b, lower(rtrim(s.Sub_Product, ' ')) AS p, greatest(coalesce(sum(s.Sales_unit), 0), 0) AS units
    FROM sales s JOIN branches l ON l.b = lower(rtrim(s.Branch, ' '))
     AND s.Transaction_date BETWEEN l.day - INTERVAL 89 DAY AND l.day
    WHERE s.Sub_Product IS NOT NULL GROUP BY 1, 2
), balances AS (
    SELECT b, p, coalesce(h.units, 0) - coalesce(s.units, 0) AS balance FROM held h FULL JOIN sold s USING (b, p)
), placed AS (
    SELECT distributor, p, label, sign(balance) AS side, abs(balance) AS units,
           sum(abs(balance)) OVER (PARTITION BY distributor, p, sign(balance) ORDER BY abs(balance) DESC, label ROWS UNBOUNDED PRECEDING) AS last
    FROM balances JOIN branches USING (b) WHERE balance <> 0 AND distributor IS NOT NULL
)
SELECT a.distributor, (SELECT min(r.Sub_Product) FROM rows r WHERE r.p = a.p), a.label, z.label,
       (least(a.last, z.last) - greatest(a.last - a.units, z.last - z.units))::BIGINT
FROM placed a JOIN placed z ON a.distributor = z.distributor AND a.p = z.p AND a.side = 1 AND z.side = -1
WHERE least(a.last, z.last) > greatest(a.last - a.units, z.last - z.units)
