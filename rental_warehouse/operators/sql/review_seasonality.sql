-- Reviews of each calendar month against a centred twelve-month trend, per wider area.
WITH batch AS (
  SELECT * FROM {{loadable_listings}}
), area AS (
  SELECT id, neighbourhood_group AS g FROM batch QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date DESC) = 1
), last AS (
  SELECT date_trunc('month', max(load_date)) AS m FROM listing_feed
), counts AS (
  SELECT g, date_trunc('month', review_date) AS month, count(*) AS n
  FROM {{fact_reviews}} r JOIN area a ON a.id = r.listing_id WHERE g IS NOT NULL AND review_date < (SELECT m FROM last) GROUP BY ALL
), months AS (
  SELECT g, unnest(generate_series(min(month), (SELECT m FROM last) - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS month FROM counts GROUP BY g
), filled AS (
  SELECT g, m.month, coalesce(n, 0) AS n FROM months m LEFT JOIN counts c USING (g, month)
), trends AS (
  SELECT a.g, a.month, any_value(a.n) AS n, sum(b.n * CASE WHEN abs(date_diff('month', a.month, b.month)) = 6 THEN 0.5 ELSE 1 END) / 12.0 AS trend
  FROM filled a JOIN filled b ON a.g = b.g AND abs(date_diff('month', a.month, b.month)) <= 6
  GROUP BY ALL HAVING count(*) = 13
)
SELECT g AS neighbourhood_group, CAST(month(month) AS INTEGER) AS month, CAST(sum(n) AS BIGINT) AS reviews,
  CASE WHEN sum(trend) > 0 THEN CAST(sum(n) AS DOUBLE) / CAST(sum(trend) AS DOUBLE) END AS seasonal_index
FROM trends GROUP BY ALL
