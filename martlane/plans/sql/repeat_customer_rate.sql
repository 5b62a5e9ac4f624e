WITH per AS (
    SELECT lower(rtrim(Customer_Name, ' ')) AS c, count(Customer_Name) AS n
    FROM sales WHERE Transaction_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
    GROUP BY 1
)
SELECT count(*) FILTER (WHERE n > 1) AS repeat_customers, count(*) AS total_customers,
       CASE WHEN count(*) > 0
            THEN CAST(count(*) FILTER (WHERE n > 1) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) END AS percentage
FROM per
