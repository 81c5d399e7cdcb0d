-- Each stored review with the price that its listing's latest snapshot up to that day had.
SELECT r.listing_id, r.review_date, b.load_date AS snapshot_date, b.price_clean AS price
FROM {{fact_reviews}} r
ASOF LEFT JOIN {{loadable_listings}} b ON r.listing_id = b.id AND r.review_date >= b.load_date
