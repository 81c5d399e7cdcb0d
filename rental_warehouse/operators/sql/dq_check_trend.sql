-- Each check of each load, and for how many loads it has been failing.
WITH checks AS (
  SELECT l.load_date, c.check_name, coalesce(c.pass, true) AS pass
  FROM (SELECT load_date FROM listing_feed UNION SELECT load_date FROM review_feed) l
  LEFT JOIN {{listings_unique_id}} u USING (load_date)
  LEFT JOIN {{listings_completeness}} lc USING (load_date)
  LEFT JOIN {{listings_range}} r USING (load_date)
  LEFT JOIN {{reviews_unique_listing_date}} d USING (load_date)
  LEFT JOIN {{reviews_completeness}} rc USING (load_date)
  LEFT JOIN {{referential_integrity}} i USING (load_date),
  LATERAL (VALUES ('listings_schema', true), ('listings_unique_id', u.pass), ('listings_completeness', lc.pass),
    ('listings_range', r.pass), ('reviews_schema', true), ('reviews_unique_listing_date', d.pass),
    ('reviews_completeness', rc.pass), ('referential_integrity', i.pass)) c(check_name, pass)
), runs AS (
  SELECT *, count(*) FILTER (pass) OVER (PARTITION BY check_name ORDER BY load_date) AS passes FROM checks
)
SELECT load_date, check_name, pass,
  CAST(count(*) FILTER (NOT pass) OVER (PARTITION BY check_name, passes ORDER BY load_date) AS INTEGER) AS failures_in_a_row
FROM runs
