-- Branch days whose net sales lie more than three sample standard deviations
-- from the branch's mean daily net sales.
WITH days AS (
    SELECT lower(rtrim(Branch, ' ')) AS b, Transaction_date AS day,
           CAST(coalesce(sum(Net_Sales), 0) AS BIGINT) AS day_net_sales
    FROM sales WHERE Transaction_date IS NOT NULL AND Branch IS NOT NULL GROUP BY 1, 2
), stats AS (
    SELECT b, avg(CAST(day_net_sales AS DOUBLE)) AS mean, stddev_samp(CAST(day_net_sales AS DOUBLE)) AS sd
    FROM days GROUP BY b
), labels AS (
    SELECT lower(rtrim(Branch, ' ')) AS b, min(Branch) AS branch
    FROM sales WHERE Transaction_date IS NOT NULL AND Branch IS NOT NULL GROUP BY 1
)
SELECT l.branch, d.day, d.day_net_sales, s.mean, s.sd, (d.day_net_sales - s.mean) / s.sd AS z
FROM days d JOIN stats s ON d.b = s.b JOIN labels l ON d.b = l.b
WHERE s.sd > 0 AND abs(d.day_net_sales - s.mean) > 3 * s.sd
