-- Listing rows breaking a quality rule, with the rules in order.
WITH p AS (
  SELECT load_date, row_num, id, host_id, room_type, price, latitude, longitude, availability_365, CASE WHEN regexp_full_match(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(replace(replace(price, '$', ''), ',', ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(12,2)) END AS price_clean,
    regexp_replace(price, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS p_trim
  FROM listing_feed
), r AS (
  SELECT load_date, row_num, id, list_filter([
    CASE WHEN id IS NULL THEN 'missing_id' END,
    CASE WHEN host_id IS NULL THEN 'missing_host_id' END,
    CASE WHEN room_type IS NULL THEN 'missing_room_type' END,
    CASE WHEN price IS NOT NULL AND p_trim <> '' AND price_clean IS NULL THEN 'price_unparseable' END,
    CASE WHEN price_clean < 0 OR price_clean > 100000 THEN 'price_out_of_range' END,
    CASE WHEN latitude NOT BETWEEN -90 AND 90 THEN 'latitude_out_of_range' END,
    CASE WHEN longitude NOT BETWEEN -180 AND 180 THEN 'longitude_out_of_range' END,
    CASE WHEN availability_365 NOT BETWEEN 0 AND 365 THEN 'availability_out_of_range' END
  ], lambda x: x IS NOT NULL) AS reasons FROM p
)
SELECT * FROM r WHERE len(reasons) > 0
