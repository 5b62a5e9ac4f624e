-- Year-to-date running net sales per folded branch for every day with rows.
WITH per AS (
    SELECT lower(rtrim(Branch, ' ')) AS b, Transaction_date AS day,
           CAST(coalesce(sum(Net_Sales), 0) AS BIGINT) AS day_net_sales
    FROM sales WHERE Transaction_date IS NOT NULL
    GROUP BY 1, 2
), labels AS (
    SELECT lower(rtrim(Branch, ' ')) AS b, min(Branch) AS branch
    FROM sales WHERE Transaction_date IS NOT NULL GROUP BY 1
)
SELECT l.branch, p.day, p.day_net_sales,
       CAST(sum(p.day_net_sales) OVER (PARTITION BY p.b, year(p.day) ORDER BY p.day
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS ytd_net_sales
FROM per p JOIN labels l ON p.b IS NOT DISTINCT FROM l.b
