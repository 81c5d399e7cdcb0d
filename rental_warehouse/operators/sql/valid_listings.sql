-- Per load: complete listing rows with coordinates and availability NULL or in range.
SELECT load_date, count(*) FILTER (WHERE id IS NOT NULL AND host_id IS NOT NULL AND room_type IS NOT NULL
    AND coalesce(latitude BETWEEN -90 AND 90, true) AND coalesce(longitude BETWEEN -180 AND 180, true)
    AND coalesce(availability_365 BETWEEN 0 AND 365, true)) AS valid_listings
FROM listing_feed GROUP BY load_date
