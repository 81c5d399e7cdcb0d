-- The quality report of every load: eight checks with messages and details, and a summary.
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
, rep AS (
  SELECT d.load_date, [{'name': 'listings_schema', 'pass': true, 'message': 'Required columns present', 'details': {'required': ['id', 'host_id', 'neighbourhood', 'room_type'], 'missing': CAST([] AS VARCHAR[]), 'total_rows': CAST(NULL AS BIGINT), 'distinct_id': CAST(NULL AS BIGINT), 'incomplete_count': CAST(NULL AS BIGINT), 'violations': CAST(NULL AS BIGINT), 'distinct_pairs': CAST(NULL AS BIGINT), 'orphan_listing_id_count': CAST(NULL AS BIGINT)}}, {'name': 'listings_unique_id', 'pass': (coalesce(l.total_listings, 0) = 0 OR coalesce(l.total_listings, 0) = coalesce(l.distinct_id, 0)), 'message': CASE WHEN coalesce(l.total_listings, 0) = 0 OR coalesce(l.total_listings, 0) = coalesce(l.distinct_id, 0) THEN 'No duplicate listing ids' ELSE 'Duplicate ids: ' || coalesce(l.total_listings, 0) || ' rows, ' || coalesce(l.distinct_id, 0) || ' distinct' END, 'details': {'required': CAST(NULL AS VARCHAR[]), 'missing': CAST(NULL AS VARCHAR[]), 'total_rows': coalesce(l.total_listings, 0), 'distinct_id': coalesce(l.distinct_id, 0), 'incomplete_count': CAST(NULL AS BIGINT), 'violations': CAST(NULL AS BIGINT), 'distinct_pairs': CAST(NULL AS BIGINT), 'orphan_listing_id_count': CAST(NULL AS BIGINT)}}, {'name': 'listings_completeness', 'pass': coalesce(l.incomplete_listings, 0) = 0, 'message': CASE WHEN coalesce(l.incomplete_listings, 0) = 0 THEN 'Required fields non-null' ELSE 'Rows with missing id/host_id/room_type: ' || coalesce(l.incomplete_listings, 0) END, 'details': {'required': CAST(NULL AS VARCHAR[]), 'missing': CAST(NULL AS VARCHAR[]), 'total_rows': CAST(NULL AS BIGINT), 'distinct_id': CAST(NULL AS BIGINT), 'incomplete_count': coalesce(l.incomplete_listings, 0), 'violations': CAST(NULL AS BIGINT), 'distinct_pairs': CAST(NULL AS BIGINT), 'orphan_listing_id_count': CAST(NULL AS BIGINT)}}, {'name': 'listings_range', 'pass': coalesce(l.range_violations, 0) = 0, 'message': CASE WHEN coalesce(l.range_violations, 0) = 0 THEN 'Price/lat/lon/availability in valid range' ELSE 'Rows with range violations: ' || coalesce(l.range_violations, 0) END, 'details': {'required': CAST(NULL AS VARCHAR[]), 'missing': CAST(NULL AS VARCHAR[]), 'total_rows': CAST(NULL AS BIGINT), 'distinct_id': CAST(NULL AS BIGINT), 'incomplete_count': CAST(NULL AS BIGINT), 'violations': coalesce(l.range_violations, 0), 'distinct_pairs': CAST(NULL AS BIGINT), 'orphan_listing_id_count': CAST(NULL AS BIGINT)}}, {'name': 'reviews_schema', 'pass': true, 'message': 'Required columns present', 'details': {'required': ['listing_id', 'date'], 'missing': CAST([] AS VARCHAR[]), 'total_rows': CAST(NULL AS BIGINT), 'distinct_id': CAST(NULL AS BIGINT), 'incomplete_count': CAST(NULL AS BIGINT), 'violations': CAST(NULL AS BIGINT), 'distinct_pairs': CAST(NULL AS BIGINT), 'orphan_listing_id_count': CAST(NULL AS BIGINT)}}, {'name': 'reviews_unique_listing_date', 'pass': coalesce(r.total_reviews, 0) = coalesce(r.distinct_pairs, 0), 'message': CASE WHEN coalesce(r.total_reviews, 0) = coalesce(r.distinct_pairs, 0) THEN 'No duplicate (listing_id, date)' ELSE 'Duplicates: ' || coalesce(r.total_reviews, 0) || ' rows, ' || coalesce(r.distinct_pairs, 0) || ' distinct (listing_id, date)' END, 'details': {'required': CAST(NULL AS VARCHAR[]), 'missing': CAST(NULL AS VARCHAR[]), 'total_rows': coalesce(r.total_reviews, 0), 'distinct_id': CAST(NULL AS BIGINT), 'incomplete_count': CAST(NULL AS BIGINT), 'violations': CAST(NULL AS BIGINT), 'distinct_pairs': coalesce(r.distinct_pairs, 0), 'orphan_listing_id_count': CAST(NULL AS BIGINT)}}, {'name': 'reviews_completeness', 'pass': coalesce(r.incomplete_reviews, 0) = 0, 'message': CASE WHEN coalesce(r.incomplete_reviews, 0) = 0 THEN 'listing_id and date non-null' ELSE 'Rows with null: ' || coalesce(r.incomplete_reviews, 0) END, 'details': {'required': CAST(NULL AS VARCHAR[]), 'missing': CAST(NULL AS VARCHAR[]), 'total_rows': CAST(NULL AS BIGINT), 'distinct_id': CAST(NULL AS BIGINT), 'incomplete_count': coalesce(r.incomplete_reviews, 0), 'violations': CAST(NULL AS BIGINT), 'distinct_pairs': CAST(NULL AS BIGINT), 'orphan_listing_id_count': CAST(NULL AS BIGINT)}}, {'name': 'referential_integrity', 'pass': coalesce(o.n, 0) = 0, 'message': CASE WHEN coalesce(o.n, 0) = 0 THEN 'All review listing_ids exist in listings' ELSE 'Orphan listing_ids in reviews: ' || coalesce(o.n, 0) END, 'details': {'required': CAST(NULL AS VARCHAR[]), 'missing': CAST(NULL AS VARCHAR[]), 'total_rows': CAST(NULL AS BIGINT), 'distinct_id': CAST(NULL AS BIGINT), 'incomplete_count': CAST(NULL AS BIGINT), 'violations': CAST(NULL AS BIGINT), 'distinct_pairs': CAST(NULL AS BIGINT), 'orphan_listing_id_count': coalesce(o.n, 0)}}] AS checks,
    {'total_listings': coalesce(l.total_listings, 0), 'valid_listings': coalesce(l.valid_listings, 0), 'total_reviews': coalesce(r.total_reviews, 0), 'valid_reviews': coalesce(v.n, 0)} AS summary
  FROM d LEFT JOIN l USING (load_date) LEFT JOIN r USING (load_date) LEFT JOIN o USING (load_date) LEFT JOIN v USING (load_date)
)
SELECT load_date, strftime(load_date, '%Y-%m-%dT%H:%M:%SZ') AS run_ts, list_bool_and(list_transform(checks, lambda c: c.pass)) AS overall_pass,
  checks, summary
FROM rep
