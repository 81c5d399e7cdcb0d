-- Rows delivered per load in each feed.
WITH l AS (SELECT load_date, count(*) AS n FROM listing_feed GROUP BY 1),
     r AS (SELECT load_date, count(*) AS n FROM review_feed GROUP BY 1)
SELECT coalesce(l.load_date, r.load_date) AS load_date, coalesce(l.n, 0) AS total_listings, coalesce(r.n, 0) AS total_reviews
FROM l FULL JOIN r ON l.load_date = r.load_date
