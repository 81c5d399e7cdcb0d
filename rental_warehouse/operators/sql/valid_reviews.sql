-- Per review load: complete review rows joined to the same load's listing rows (repeats multiply).
WITH loads AS (SELECT DISTINCT load_date FROM review_feed),
r AS (SELECT load_date, listing_id, CASE WHEN regexp_full_match(regexp_replace(date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}') THEN try_cast(regexp_replace(date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DATE) END AS review_date FROM review_feed),
j AS (
  SELECT r.load_date, count(*) AS n FROM r JOIN listing_feed l ON l.load_date = r.load_date AND l.id = r.listing_id
  WHERE r.listing_id IS NOT NULL AND r.review_date IS NOT NULL GROUP BY r.load_date
)
SELECT loads.load_date, coalesce(j.n, 0) AS valid_reviews FROM loads LEFT JOIN j USING (load_date)
