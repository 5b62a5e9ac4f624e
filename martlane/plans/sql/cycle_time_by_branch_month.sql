-- Cycle time per month, distributor and branch (folded: case and trailing
-- spaces ignored, labelled by the smallest spelling).
SELECT date_trunc('month', Transaction_date)::DATE AS month, Distributor AS distributor,
       min(min(Branch)) OVER (PARTITION BY lower(rtrim(Branch, ' '))) AS branch, count(*) AS lines,
       CAST(sum(CAST(round(Lead_time * 100) AS BIGINT)) AS DOUBLE) / count(*) / 100.0 AS avg_cycle_time,
       count(*) FILTER (WHERE Lead_time < 0) AS negative_lines
FROM sales
WHERE Transaction_date IS NOT NULL AND Lead_time IS NOT NULL
GROUP BY date_trunc('month', Transaction_date), Distributor, lower(rtrim(Branch, ' '))
