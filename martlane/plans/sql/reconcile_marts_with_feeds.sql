-- Control totals of the feeds, and how they split into mart and left-out rows.
WITH feeds AS (
    SELECT 'sales' AS mart, BRANCH AS branch, [1, forecast, units, sales_value, net_sales, NET_PROFIT, GROSS_PROFIT] AS amounts FROM sales_feed_rows
    UNION ALL SELECT 'stock', BRANCH, [1, AVAILABLE_QTY, AVAILABLE_VALUE, Value_obsoleted] FROM apl_stock_feed
    UNION ALL SELECT 'stock', Cabang, [1, Qty_Conv_Unrestricted, Total_Value_Stock_Unrestricted, Value_obsoleted] FROM kftd_stock_feed
), marts AS (
    SELECT 'sales' AS mart, Branch AS branch,
           [1, Forecasted_Sales_unit, Sales_unit, Sales_value, Net_Sales, Net_Profit, Gross_Profit] AS amounts FROM sales
    UNION ALL SELECT 'stock', Branch, [1, Available_stock_qty, Available_stock_value, Value_obsoleted] FROM stock
), measures AS (
    SELECT 'sales' AS mart, unnest(['rows', 'Forecasted_Sales_unit', 'Sales_unit', 'Sales_value', 'Net_Sales', 'Net_Profit', 'Gross_Profit']) AS measure,
           unnest(range(1, 8)) AS place
    UNION ALL SELECT 'stock', unnest(['rows', 'Available_stock_qty', 'Available_stock_value', 'Value_obsoleted']), unnest(range(1, 5))
), sent AS (
    SELECT f.mart, lower(rtrim(branch, ' ')) AS b, min(branch) AS label, measure, coalesce(sum(amounts[place]), 0)::BIGINT AS total
    FROM feeds f JOIN measures m ON m.mart = f.mart GROUP BY f.mart, b, measure
), kept AS (
    SELECT f.mart, lower(rtrim(branch, ' ')) AS b, measure, coalesce(sum(amounts[place]), 0)::BIGINT AS total
    FROM marts f JOIN measures m ON m.mart = f.mart GROUP BY f.mart, b, measure
)
SELECT s.mart, s.label, s.measure, s.total, s.total - coalesce(k.total, 0), coalesce(k.total, 0), 0::BIGINT
FROM sent s LEFT JOIN kept k ON k.mart = s.mart AND k.measure = s.measure AND k.b IS NOT DISTINCT FROM s.b
