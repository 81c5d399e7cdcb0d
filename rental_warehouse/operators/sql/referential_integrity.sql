-- Per review load: distinct listing ids named by reviews but absent from that load's listings.
WITH loads AS (SELECT DISTINCT load_date FROM review_feed),
o AS (
  SELECT r.load_date, count(DISTINCT r.listing_id) AS n FROM review_feed r
  WHERE r.listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listing_feed l WHERE l.load_date = r.load_date AND l.id = r.listing_id)
  GROUP BY r.load_date
)
SELECT loads.load_date, coalesce(o.n, 0) AS orphan_listing_id_count, coalesce(o.n, 0) = 0 AS pass
FROM loads LEFT JOIN o USING (load_date)
