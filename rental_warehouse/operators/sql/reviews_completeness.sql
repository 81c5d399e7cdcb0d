-- Per load: review rows lacking a listing id or a valid date.
WITH r AS (SELECT load_date, listing_id, CASE WHEN regexp_full_match(regexp_replace(date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}') THEN try_cast(regexp_replace(date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DATE) END AS review_date FROM review_feed),
a AS (SELECT load_date, count(*) FILTER (WHERE listing_id IS NULL OR review_date IS NULL) AS incomplete_count FROM r GROUP BY load_date)
SELECT load_date, incomplete_count, incomplete_count = 0 AS pass FROM a
