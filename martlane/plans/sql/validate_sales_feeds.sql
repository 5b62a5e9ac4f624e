-- Failing rows per distributor and check over both raw sales feeds; repeats
-- count every copy of a row after its first, over the raw columns.
WITH f AS (
    SELECT distributor, d, t_ok, md, mt_ok, SALES_PERSON, units,
           coalesce(length(CUSTOMER_NAME) > 100, FALSE)
           OR coalesce(length(SALES_PERSON) > 50, FALSE)
           OR coalesce(length(CASE WHEN item IS NULL THEN NULL
                                   WHEN strpos(item, ' ') = 0 THEN item
                                   ELSE substr(item, 1, strpos(item, ' ') - 1) END) > 50, FALSE)
           OR coalesce(length(item) > 50, FALSE)
           OR coalesce(length(BRANCH) > 50, FALSE) AS overlong
    FROM sales_feed_rows
), dists AS (
    SELECT * FROM (VALUES ('APL'), ('KFTD')) v(distributor)
), c AS (
    SELECT distributor,
           count(*) FILTER (WHERE d IS NULL) AS no_transaction_date,
           count(*) FILTER (WHERE NOT coalesce(t_ok, FALSE)) AS bad_transaction_time,
           count(*) FILTER (WHERE md IS NULL OR NOT coalesce(mt_ok, FALSE)) AS bad_manuf_time,
           count(*) FILTER (WHERE SALES_PERSON IS NULL) AS no_seller,
           count(*) FILTER (WHERE overlong) AS overlong_text,
           count(*) FILTER (WHERE units < 0) AS negative_units
    FROM f GROUP BY distributor
), reps AS (
    SELECT 'APL' AS distributor,
           (SELECT count(*) FROM apl_sales_feed)
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM apl_sales_feed)) AS repeated_row
    UNION ALL
    SELECT 'KFTD',
           (SELECT count(*) FROM kftd_sales_feed)
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM kftd_sales_feed))
), wide AS (
    SELECT d.distributor,
           coalesce(c.no_transaction_date, 0) AS no_transaction_date,
           coalesce(c.bad_transaction_time, 0) AS bad_transaction_time,
           coalesce(c.bad_manuf_time, 0) AS bad_manuf_time,
           coalesce(c.no_seller, 0) AS no_seller,
           coalesce(c.overlong_text, 0) AS overlong_text,
           coalesce(c.negative_units, 0) AS negative_units,
           coalesce(r.repeated_row, 0) AS repeated_row
    FROM dists d LEFT JOIN c ON c.distributor = d.distributor
    LEFT JOIN reps r ON r.distributor = d.distributor
)
SELECT distributor, 'no_transaction_date' AS "check", CAST(no_transaction_date AS BIGINT) AS rows FROM wide
UNION ALL SELECT distributor, 'bad_transaction_time', bad_transaction_time FROM wide
UNION ALL SELECT distributor, 'bad_manuf_time', bad_manuf_time FROM wide
UNION ALL SELECT distributor, 'no_seller', no_seller FROM wide
UNION ALL SELECT distributor, 'overlong_text', overlong_text FROM wide
UNION ALL SELECT distributor, 'negative_units', negative_units FROM wide
UNION ALL SELECT distributor, 'repeated_row', repeated_row FROM wide
