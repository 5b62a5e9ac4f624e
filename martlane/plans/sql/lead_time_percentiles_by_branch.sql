-- Nearest-rank median and 90th percentile, negative share and mean of lead
-- time per distributor and folded branch.
WITH r AS (
    SELECT Distributor, lower(rtrim(Branch, ' ')) AS b, Branch, Lead_time,
           row_number() OVER (PARTITION BY Distributor, lower(rtrim(Branch, ' ')) ORDER BY Lead_time) AS rn,
           count(*) OVER (PARTITION BY Distributor, lower(rtrim(Branch, ' '))) AS n
    FROM sales WHERE Lead_time IS NOT NULL
)
SELECT Distributor AS distributor, min(Branch) AS branch, max(n) AS n,
       max(Lead_time) FILTER (WHERE rn = CAST(ceil(n * 0.5) AS BIGINT)) AS p50,
       max(Lead_time) FILTER (WHERE rn = CAST(ceil(n * 0.9) AS BIGINT)) AS p90,
       CAST(count(*) FILTER (WHERE Lead_time < 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS negative_share,
       avg(Lead_time) AS mean
FROM r GROUP BY Distributor, b
