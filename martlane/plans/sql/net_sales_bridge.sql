-- Change in net sales from 2021 to 2022 by volume, price and range.
WITH named AS (
    SELECT *, lower(rtrim(Branch, ' ')) AS b, lower(rtrim(Sub_Product, ' ')) AS p FROM sales
), branches AS (
    SELECT b, min(Branch) AS label FROM named GROUP BY b
), products AS (
    SELECT p, min(Sub_Product) AS label FROM named GROUP BY p
), per AS (
    SELECT b, p, coalesce(sum(Sales_unit) FILTER (year(Transaction_date) = 2021), 0)::BIGINT AS u1,
           coalesce(sum(Sales_unit) FILTER (year(Transaction_date) = 2022), 0)::BIGINT AS u2,
           coalesce(sum(Net_Sales) FILTER (year(Transaction_date) = 2021), 0)::BIGINT AS n1,
           coalesce(sum(Net_Sales) FILTER (year(Transaction_date) = 2022), 0)::BIGINT AS n2
    FROM named WHERE year(Transaction_date) IN (2021, 2022) AND Sales_unit IS NOT NULL AND Net_Sales IS NOT NULL GROUP BY b, p
)
SELECT x.label, y.label, u1, u2, n1, n2,
       CASE WHEN u1 > 0 AND u2 > 0 THEN round((u2 - u1) * (n1::DOUBLE / u1), 2) ELSE 0.0::DOUBLE END,
       CASE WHEN u1 > 0 AND u2 > 0 THEN round((n2::DOUBLE / u2 - n1::DOUBLE / u1) * u2, 2) ELSE 0.0::DOUBLE END,
       CASE WHEN u1 > 0 AND u2 > 0 THEN 0.0::DOUBLE ELSE (n2 - n1)::DOUBLE END
FROM per JOIN branches x ON x.b IS NOT DISTINCT FROM per.b JOIN products y ON y.p IS NOT DISTINCT FROM per.p
