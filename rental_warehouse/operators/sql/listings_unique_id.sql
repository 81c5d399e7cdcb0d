-- Per load: listing rows against distinct non-NULL ids.
SELECT load_date, count(*) AS total_rows, count(DISTINCT id) AS distinct_id,
  count(*) = 0 OR count(*) = count(DISTINCT id) AS pass
FROM listing_feed GROUP BY load_date
