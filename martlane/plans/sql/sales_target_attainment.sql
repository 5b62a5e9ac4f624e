-- Net sales and the latest target per branch or seller and month.
WITH sold AS (
    SELECT 'BRANCH' AS level, Branch AS name, Transaction_date AS d, Net_Sales AS net FROM sales
    UNION ALL SELECT 'SELLER', Sales_person, Transaction_date, Net_Sales FROM sales
), aims AS (
    SELECT TARGET_LEVEL AS level, TARGET_NAME AS name, lower(rtrim(TARGET_NAME, ' ')) AS k, date_trunc('month', TARGET_MONTH)::DATE AS month,
           TARGET_NET_SALES AS aim, ISSUED_ON
    FROM sales_targets WHERE TARGET_LEVEL IN ('BRANCH', 'SELLER') AND TARGET_NAME IS NOT NULL AND TARGET_MONTH IS NOT NULL
                         AND TARGET_NET_SALES IS NOT NULL
), latest AS (
    SELECT level, k, month, aim FROM aims
    QUALIFY row_number() OVER (PARTITION BY level, k, month ORDER BY ISSUED_ON DESC NULLS LAST, aim DESC) = 1
), lines AS (
    SELECT level, name, lower(rtrim(name, ' ')) AS k, date_trunc('month', d)::DATE AS month, net FROM sold WHERE name IS NOT NULL AND d IS NOT NULL
), monthly AS (
    SELECT level, k, month, coalesce(sum(net), 0)::BIGINT AS net FROM lines GROUP BY 1, 2, 3
), labels AS (
    SELECT level, k, min(name) AS label FROM (SELECT level, k, name FROM lines UNION ALL SELECT level, k, name FROM aims) GROUP BY 1, 2
)
SELECT level, label, month, aim, coalesce(net, 0), CASE WHEN aim <> 0 THEN coalesce(net, 0)::DOUBLE * 100 / aim::DOUBLE END
FROM monthly FULL JOIN latest USING (level, k, month) JOIN labels USING (level, k)
