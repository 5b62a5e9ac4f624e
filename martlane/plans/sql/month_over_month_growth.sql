-- Monthly net sales per distributor over its full month range, with growth
-- against the previous month and the same month a year before.
WITH per AS (
    SELECT Distributor, date_trunc('month', Transaction_date)::DATE AS month,
           coalesce(sum(Net_Sales), 0) AS ns
    FROM sales WHERE Transaction_date IS NOT NULL GROUP BY 1, 2
), span AS (
    SELECT Distributor, min(month) AS lo, max(month) AS hi FROM per GROUP BY 1
), cal AS (
    SELECT Distributor, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
), full_range AS (
    SELECT c.Distributor, c.month, CAST(coalesce(p.ns, 0) AS BIGINT) AS net_sales
    FROM cal c LEFT JOIN per p ON c.Distributor = p.Distributor AND c.month = p.month
)
SELECT f.Distributor AS distributor, f.month, f.net_sales,
       CASE WHEN m.net_sales <> 0
            THEN CAST(f.net_sales - m.net_sales AS DOUBLE) * 100.0 / CAST(m.net_sales AS DOUBLE) END AS mom_pct,
       CASE WHEN y.net_sales <> 0
            THEN CAST(f.net_sales - y.net_sales AS DOUBLE) * 100.0 / CAST(y.net_sales AS DOUBLE) END AS yoy_pct
FROM full_range f
LEFT JOIN full_range m ON m.Distributor = f.Distributor AND m.month = CAST(f.month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN full_range y ON y.Distributor = f.Distributor AND y.month = CAST(f.month - INTERVAL 12 MONTH AS DATE)
