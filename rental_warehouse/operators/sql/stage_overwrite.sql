-- Staging listings after staging the first and then the newest load: the newest load's rows with its load id.
SELECT strftime(load_date, '%Y%m%d') || '_000000' AS load_id, *
FROM listing_feed WHERE load_date = (SELECT max(load_date) FROM listing_feed)
