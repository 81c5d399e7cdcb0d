-- Descriptions of listings that one of the two latest deliveries holds more often than the other.
WITH loads AS (
  SELECT DISTINCT load_date FROM listing_feed ORDER BY load_date DESC LIMIT 2
), counted AS (
  SELECT id, name, host_id, host_name, neighbourhood_group, neighbourhood, latitude, longitude, room_type, license,
    count(*) FILTER (load_date = (SELECT min(load_date) FROM loads)) AS rows_before,
    count(*) FILTER (load_date = (SELECT max(load_date) FROM loads)) AS rows_after
  FROM listing_feed WHERE load_date IN (FROM loads)
  GROUP BY ALL
)
SELECT * FROM counted WHERE rows_before <> rows_after
