-- Both sales feeds renamed to common columns, KFTD item names stripped of
-- their 7-character pack suffix, with the two time stamps and lead time.
WITH raw AS (
    SELECT 0 AS feed_rank, 'APL' AS distributor,
           TRANSACTION_DATE AS d, TRANSACTION_TIME AS t,
           MANUF_DATE AS md, MANUF_TIME AS mt,
           SALES_PERSON, ITEM_NAME AS item, CUSTOMER_NAME, BRANCH,
           SALES_FORECAST AS forecast, SALES_UNIT AS units,
           SALES_VALUE AS sales_value, NET_SALES AS net_sales,
           NET_PROFIT, GROSS_PROFIT
    FROM apl_sales_feed
    UNION ALL
    SELECT 1, 'KFTD', POSTING_DATE, POSTING_TIME,
           MANUFACTURING_DATE, MANUFACTURING_TIME,
           SALES_PERSON,
           CASE WHEN length(rtrim(ITEM_NAME, ' ')) >= 7
                THEN substr(rtrim(ITEM_NAME, ' '), 1, length(rtrim(ITEM_NAME, ' ')) - 7) END,
           CUSTOMER_NAME, BRANCH,
           FORECAST_SALES_UNIT, SALES_UNITS, CAST(NULL AS BIGINT), SALES_VALUE,
           NET_PROFIT, GROSS_PROFIT
    FROM kftd_sales_feed
), times AS (
    SELECT *,
           trim(t, ' ') AS tt, trim(mt, ' ') AS mtt
    FROM raw
), parts AS (
    SELECT *,
           regexp_full_match(tt, '([0-9]{1,2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,7})?')
             AND TRY_CAST(regexp_extract(tt, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})', 1) AS INT) <= 23
             AND TRY_CAST(regexp_extract(tt, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})', 2) AS INT) <= 59
             AND TRY_CAST(regexp_extract(tt, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})', 3) AS INT) <= 59 AS t_ok,
           regexp_full_match(mtt, '([0-9]{1,2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,7})?')
             AND TRY_CAST(regexp_extract(mtt, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})', 1) AS INT) <= 23
             AND TRY_CAST(regexp_extract(mtt, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})', 2) AS INT) <= 59
             AND TRY_CAST(regexp_extract(mtt, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})', 3) AS INT) <= 59 AS mt_ok
    FROM times
), secs AS (
    SELECT *,
           CASE WHEN t_ok THEN
             CAST(regexp_extract(tt, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})', 1) AS BIGINT) * 3600
             + TRY_CAST(regexp_extract(tt, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})', 2) AS BIGINT) * 60
             + TRY_CAST(regexp_extract(tt, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})', 3) AS BIGINT) END AS t_s,
           CASE WHEN t_ok THEN CAST(substr(rpad(regexp_extract(tt, '\.([0-9]{1,7})$', 1), 6, '0'), 1, 6) AS BIGINT) END AS t_us,
           CASE WHEN mt_ok THEN
             CAST(regexp_extract(mtt, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})', 1) AS BIGINT) * 3600
             + TRY_CAST(regexp_extract(mtt, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})', 2) AS BIGINT) * 60
             + TRY_CAST(regexp_extract(mtt, '^([0-9]{1,2}):([0-9]{2}):([0-9]{2})', 3) AS BIGINT) END AS mt_s,
           CASE WHEN mt_ok THEN CAST(substr(rpad(regexp_extract(mtt, '\.([0-9]{1,7})$', 1), 6, '0'), 1, 6) AS BIGINT) END AS mt_us
    FROM parts
), lead AS (
    SELECT *,
           CASE WHEN d IS NOT NULL AND t_s IS NOT NULL
                THEN CAST(d AS TIMESTAMP) + to_microseconds(t_s * 1000000 + t_us) END AS transaction_datetime,
           CASE WHEN md IS NOT NULL AND mt_s IS NOT NULL
                THEN CAST(md AS TIMESTAMP) + to_microseconds(mt_s * 1000000 + mt_us) END AS manuf_datetime,
           CASE WHEN d IS NOT NULL AND md IS NOT NULL AND t_s IS NOT NULL AND mt_s IS NOT NULL
                THEN date_diff('day', d, md) * 86400 + (mt_s - t_s) END AS lead_s
    FROM secs
)
SELECT *,
       CASE WHEN lead_s IS NULL THEN NULL
            WHEN lead_s < 0 THEN -CAST((abs(lead_s) + 18) // 36 AS DOUBLE) / CAST(100 AS DOUBLE)
            ELSE CAST((abs(lead_s) + 18) // 36 AS DOUBLE) / CAST(100 AS DOUBLE) END AS lead_time
FROM lead
