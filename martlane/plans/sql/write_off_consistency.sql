-- Per distributor and month: expired rows not written off, and rows written off before expiry.
SELECT Distributor AS distributor, date_trunc('month', Date_Updated)::DATE AS month, count(*) AS rows,
       count(*) FILTER (WHERE Exp_date < Date_Updated AND Value_obsoleted = 0) AS expired_not_written,
       CAST(coalesce(sum(Available_stock_value) FILTER (WHERE Exp_date < Date_Updated AND Value_obsoleted = 0), 0)
            AS BIGINT) AS expired_not_written_value,
       count(*) FILTER (WHERE Value_obsoleted > 0 AND Exp_date >= Date_Updated) AS written_not_expired,
       CAST(coalesce(sum(Available_stock_value) FILTER (WHERE Value_obsoleted > 0 AND Exp_date >= Date_Updated), 0)
            AS BIGINT) AS written_not_expired_value
FROM stock
WHERE Date_Updated IS NOT NULL AND Exp_date IS NOT NULL AND Value_obsoleted IS NOT NULL
GROUP BY 1, 2
