-- Every customer name with its outlet and the outlet's other names.
WITH ids AS (
    SELECT lower(rtrim(OUTLET_NAME, ' ')) AS k, min(OUTLET_ID) AS id FROM customer_master WHERE OUTLET_NAME IS NOT NULL GROUP BY 1
), names AS (
    SELECT lower(rtrim(Customer_Name, ' ')) AS k, min(Customer_Name) AS label, count(*) AS lines,
           coalesce(sum(Net_Sales), 0)::BIGINT AS net FROM sales GROUP BY 1
), linked AS (
    SELECT n.*, i.id FROM names n LEFT JOIN ids i ON i.k = n.k
), outlets AS (
    SELECT id, count(*) AS names, sum(lines)::BIGINT AS lines FROM linked WHERE id IS NOT NULL GROUP BY id
)
SELECT l.label, l.id, l.lines, l.net, coalesce(o.names, 1), coalesce(o.lines, l.lines) FROM linked l LEFT JOIN outlets o ON o.id = l.id
