SELECT min(s.Sales_person) AS sales_person, min(e.EMPLOYEE_NAME) AS employee_name,
       CAST(sum(s.Net_Profit) AS BIGINT) AS net_profit
FROM sales s
LEFT JOIN employee_roster e
  ON lower(rtrim(s.Sales_person, ' ')) = lower(rtrim(e.EMPLOYEE_CODE, ' '))
GROUP BY lower(rtrim(s.Sales_person, ' ')), lower(rtrim(e.EMPLOYEE_NAME, ' '))
ORDER BY net_profit DESC NULLS LAST, sales_person ASC NULLS FIRST, employee_name ASC NULLS FIRST
