-- One row per load with the main quality counts and an overall verdict.
WITH l AS (
  SELECT load_date, count(*) AS total_listings, count(DISTINCT id) AS distinct_id,
    count(*) FILTER (WHERE id IS NULL OR host_id IS NULL OR room_type IS NULL) AS incomplete_listings,
    count(*) FILTER (WHERE id IS NOT NULL AND host_id IS NOT NULL AND room_type IS NOT NULL
      AND coalesce(latitude BETWEEN -90 AND 90, true) AND coalesce(longitude BETWEEN -180 AND 180, true)
      AND coalesce(availability_365 BETWEEN 0 AND 365, true)) AS valid_listings,
    count(*) FILTER (WHERE coalesce(pc < 0 OR pc > 100000, false)
      OR coalesce(latitude NOT BETWEEN -90 AND 90, false) OR coalesce(longitude NOT BETWEEN -180 AND 180, false)
      OR coalesce(availability_365 NOT BETWEEN 0 AND 365, false)) AS range_violations
  FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(12,2)) END AS pc FROM listing_feed) GROUP BY load_date
), rr AS (SELECT load_date, listing_id, CASE WHEN regexp_full_match(regexp_replace(date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}') THEN try_cast(regexp_replace(date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DATE) END AS review_date FROM review_feed),
r AS (
  SELECT load_date, count(*) AS total_reviews, count(DISTINCT (listing_id, review_date)) AS distinct_pairs,
    count(*) FILTER (WHERE listing_id IS NULL OR review_date IS NULL) AS incomplete_reviews
  FROM rr GROUP BY load_date
), o AS (
  SELECT r.load_date, count(DISTINCT r.listing_id) AS n FROM review_feed r
  WHERE r.listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listing_feed l WHERE l.load_date = r.load_date AND l.id = r.listing_id)
  GROUP BY r.load_date
), v AS (
  SELECT rr.load_date, count(*) AS n FROM rr JOIN listing_feed l ON l.load_date = rr.load_date AND l.id = rr.listing_id
  WHERE rr.listing_id IS NOT NULL AND rr.review_date IS NOT NULL GROUP BY rr.load_date
), d AS (SELECT load_date FROM l UNION SELECT load_date FROM r)
SELECT d.load_date, coalesce(l.total_listings, 0) AS total_listings, coalesce(l.valid_listings, 0) AS valid_listings,
  coalesce(r.total_reviews, 0) AS total_reviews, coalesce(v.n, 0) AS valid_reviews,
  coalesce(l.range_violations, 0) AS range_violations, coalesce(r.incomplete_reviews, 0) AS incomplete_reviews,
  coalesce(o.n, 0) AS orphan_listing_ids,
  (coalesce(l.total_listings, 0) = 0 OR l.total_listings = l.distinct_id)
    AND coalesce(l.incomplete_listings, 0) = 0 AND coalesce(l.range_violations, 0) = 0
    AND coalesce(r.total_reviews, 0) = coalesce(r.distinct_pairs, 0) AND coalesce(r.incomplete_reviews, 0) = 0
    AND coalesce(o.n, 0) = 0 AS overall_pass
FROM d LEFT JOIN l USING (load_date) LEFT JOIN r USING (load_date) LEFT JOIN o USING (load_date) LEFT JOIN v USING (load_date)
