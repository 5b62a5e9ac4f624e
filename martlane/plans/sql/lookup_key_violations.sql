-- Lookup keys that are null or occur more than once (folded), per lookup table.
WITH keys AS (
    SELECT 'employee_roster' AS lookup, EMPLOYEE_CODE AS v FROM employee_roster
    UNION ALL SELECT 'distributor_list', Distributor FROM distributor_list
    UNION ALL SELECT 'sub_product_list', Sub_Product FROM sub_product_list
)
SELECT lookup, min(v) AS key_value, count(*) AS rows, count(DISTINCT v) AS spellings
FROM keys GROUP BY lookup, lower(rtrim(v, ' '))
HAVING count(*) > 1 OR min(v) IS NULL
