-- Names that ended with one load while most of their listings took a name that the next load is first to have.
WITH batch AS (
  SELECT load_date, id, neighbourhood, lower(neighbourhood) AS name FROM {{loadable_listings}} WHERE neighbourhood IS NOT NULL
), pairs AS (
  SELECT load_date AS p, lead(load_date) OVER (ORDER BY load_date) AS d FROM (SELECT DISTINCT load_date FROM listing_feed)
), shown AS (
  SELECT load_date, name, neighbourhood AS spelling FROM batch GROUP BY load_date, name, neighbourhood
  QUALIFY row_number() OVER (PARTITION BY load_date, name ORDER BY count(*) DESC, neighbourhood) = 1
), moved AS (
  SELECT o.name AS old_name, n.name AS new_name, p, d, count(*) AS moved
  FROM pairs JOIN batch o ON o.load_date = p JOIN batch n ON n.load_date = d AND n.id = o.id GROUP BY ALL
)
SELECT a.spelling AS old_neighbourhood, b.spelling AS new_neighbourhood, m.d AS renamed_on,
  CAST((SELECT sum(moved) FROM moved x WHERE x.old_name = m.old_name AND x.d = m.d) AS BIGINT) AS continuing_listings, m.moved AS moved_listings
FROM moved m JOIN shown a ON a.load_date = m.p AND a.name = m.old_name JOIN shown b ON b.load_date = m.d AND b.name = m.new_name
WHERE NOT EXISTS (FROM batch x WHERE x.name = m.old_name AND x.load_date >= m.d)
  AND NOT EXISTS (FROM batch x WHERE x.name = m.new_name AND x.load_date < m.d)
  AND 2 * m.moved > continuing_listings
