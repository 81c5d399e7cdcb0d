-- Per load: listing rows missing id, host_id or room_type.
SELECT load_date, count(*) FILTER (WHERE id IS NULL OR host_id IS NULL OR room_type IS NULL) AS incomplete_count,
  count(*) FILTER (WHERE id IS NULL OR host_id IS NULL OR room_type IS NULL) = 0 AS pass
FROM listing_feed GROUP BY load_date
