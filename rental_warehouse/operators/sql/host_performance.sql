-- Hosts of the latest load scored on revenue, reviews and portfolio, ranked.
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
), latest AS (
  SELECT * FROM batch WHERE load_date = (SELECT max(load_date) FROM listing_feed)
), h AS (
  SELECT host_id, arg_max_null(host_name, row_num) AS host_name,
    CAST(sum(coalesce(estimated_revenue_365, 0)) AS DECIMAL(22,2)) AS total_estimated_revenue,
    CAST(sum(coalesce(number_of_reviews, 0)) AS BIGINT) AS total_reviews, count(*) AS listing_count
  FROM latest GROUP BY host_id
), sc AS (
  SELECT *,
    coalesce((total_estimated_revenue - min(total_estimated_revenue) OVER ()) * 100.0 / nullif(max(total_estimated_revenue) OVER () - min(total_estimated_revenue) OVER (), 0), 0) AS r,
    coalesce((total_reviews - min(total_reviews) OVER ()) * 100.0 / nullif(max(total_reviews) OVER () - min(total_reviews) OVER (), 0), 0) AS v,
    coalesce((listing_count - min(listing_count) OVER ()) * 100.0 / nullif(max(listing_count) OVER () - min(listing_count) OVER (), 0), 0) AS p
  FROM h
), scored AS (
  SELECT *, round(0.4 * CAST(r AS DOUBLE) + 0.4 * CAST(v AS DOUBLE) + 0.2 * CAST(p AS DOUBLE), 2) AS performance_score FROM sc
)
SELECT host_id, host_name, performance_score,
  CAST(rank() OVER (ORDER BY performance_score DESC) AS INTEGER) AS ranking,
  {'total_estimated_revenue': total_estimated_revenue, 'total_reviews': total_reviews, 'listing_count': listing_count} AS key_metrics_breakdown
FROM scored
