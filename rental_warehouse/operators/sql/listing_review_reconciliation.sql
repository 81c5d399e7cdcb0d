-- Declared against stored reviews per listing of the latest load.
WITH clean AS (
WITH s AS (
  SELECT *,
    regexp_replace(replace(replace(price, '$', ''), ',', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS p_txt,
    regexp_replace(last_review, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS lr_txt
  FROM listing_feed
), c AS (
  SELECT load_date, row_num, id,
    nullif(regexp_replace(name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), 'nan') AS name,
    host_id,
    nullif(regexp_replace(host_name, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), 'nan') AS host_name,
    nullif(regexp_replace(neighbourhood_group, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), 'nan') AS neighbourhood_group,
    nullif(regexp_replace(neighbourhood, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), 'nan') AS neighbourhood,
    latitude, longitude,
    nullif(regexp_replace(room_type, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), 'nan') AS room_type,
    price,
    CASE WHEN regexp_full_match(p_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(p_txt AS DECIMAL(12,2)) END AS price_clean,
    minimum_nights, number_of_reviews,
    CASE WHEN regexp_full_match(lr_txt, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}') THEN try_cast(lr_txt AS DATE) END AS last_review_date,
    CASE WHEN isnan(reviews_per_month) THEN NULL ELSE reviews_per_month END AS reviews_per_month,
    calculated_host_listings_count, availability_365, number_of_reviews_ltm,
    nullif(regexp_replace(license, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), 'nan') AS license
  FROM s
)
SELECT load_date, row_num, id, name, host_id, host_name, neighbourhood_group, neighbourhood,
  latitude, longitude, room_type, price, price_clean, minimum_nights, number_of_reviews,
  last_review_date, reviews_per_month, calculated_host_listings_count, availability_365,
  number_of_reviews_ltm, license,
  CAST(round(price_clean * coalesce(availability_365, 0) / 365, 2) AS DECIMAL(12,2)) AS estimated_revenue_365,
  CAST(least(1, greatest(0, round(1 - coalesce(availability_365, 0) / 365, 4))) AS DECIMAL(5,4)) AS occupancy_rate,
  CASE WHEN price_clean IS NULL OR price_clean < 0 THEN 'unknown'
       WHEN price_clean <= 100 THEN 'budget'
       WHEN price_clean <= 200 THEN 'mid'
       WHEN price_clean <= 500 THEN 'premium'
       ELSE 'luxury' END AS price_tier
FROM c

), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY load_date, id ORDER BY row_num DESC) AS rn
  FROM clean WHERE id IS NOT NULL AND host_id IS NOT NULL
), batch AS (
  SELECT load_date, id, row_num, nullif(name, '') AS name, host_id, nullif(host_name, '') AS host_name,
    nullif(neighbourhood_group, '') AS neighbourhood_group, nullif(neighbourhood, '') AS neighbourhood,
    latitude, longitude, coalesce(nullif(room_type, ''), 'Unknown') AS room_type, price_clean,
    minimum_nights, number_of_reviews, last_review_date, reviews_per_month,
    calculated_host_listings_count, availability_365, number_of_reviews_ltm,
    nullif(license, '') AS license, estimated_revenue_365, occupancy_rate, price_tier
  FROM ranked WHERE rn = 1
), cr AS (SELECT load_date, listing_id, date, CASE WHEN regexp_full_match(regexp_replace(date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}') THEN try_cast(regexp_replace(date, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DATE) END AS review_date FROM review_feed), first_seen AS (SELECT id AS listing_id, min(load_date) AS first_load FROM batch GROUP BY id)
, cnt AS (
  SELECT cr.listing_id, cr.review_date, cr.load_date, count(*) AS n FROM cr JOIN first_seen f ON f.listing_id = cr.listing_id
  WHERE cr.listing_id IS NOT NULL AND cr.review_date IS NOT NULL AND f.first_load <= cr.load_date
  GROUP BY ALL
), added AS (
  SELECT *, n - coalesce(max(n) OVER (PARTITION BY listing_id, review_date ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS k FROM cnt
), fact AS (
  SELECT listing_id, review_date, CAST(year(review_date) * 10000 + month(review_date) * 100 + day(review_date) AS INTEGER) AS date_sk, load_date
  FROM added, range(k) WHERE k > 0
), latest AS (SELECT * FROM batch WHERE load_date = (SELECT max(load_date) FROM listing_feed))
, rc AS (SELECT listing_id, count(*) AS n, max(review_date) AS last FROM fact GROUP BY 1)
SELECT l.id AS listing_id, l.number_of_reviews AS declared_reviews, coalesce(rc.n, 0) AS stored_reviews,
  l.last_review_date AS declared_last_review, rc.last AS observed_last_review,
  coalesce(l.number_of_reviews = coalesce(rc.n, 0), false) AS counts_match, coalesce(l.last_review_date = rc.last, false) AS dates_match
FROM latest l LEFT JOIN rc ON rc.listing_id = l.id
