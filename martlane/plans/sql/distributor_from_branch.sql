-- Each distinct stock-feed branch text with the smallest distributor name it
-- contains (ignoring case) and how many distinct names it contains.
WITH br AS (
    SELECT BRANCH AS branch FROM apl_stock_feed UNION SELECT Cabang FROM kftd_stock_feed
), names AS (
    SELECT DISTINCT Distributor AS name FROM distributor_list
    WHERE Distributor IS NOT NULL AND length(Distributor) > 0
)
SELECT b.branch, min(n.name) AS distributor, count(DISTINCT n.name) AS matches
FROM br b LEFT JOIN names n ON contains(lower(b.branch), lower(n.name))
GROUP BY b.branch
