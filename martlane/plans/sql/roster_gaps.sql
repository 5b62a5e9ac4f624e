-- Folded seller codes that match no roster code, with their rows and net sales.
WITH codes AS (
    SELECT DISTINCT lower(rtrim(EMPLOYEE_CODE, ' ')) AS k FROM employee_roster
    WHERE EMPLOYEE_CODE IS NOT NULL
)
SELECT min(Sales_person) AS sales_person, count(*) AS rows, CAST(sum(Net_Sales) AS BIGINT) AS net_sales
FROM sales
WHERE Sales_person IS NULL OR lower(rtrim(Sales_person, ' ')) NOT IN (SELECT k FROM codes)
GROUP BY lower(rtrim(Sales_person, ' '))
