-- For each day between two changes of a listing, its version, its host and the host's version; equal neighbours merged.
WITH batch AS (
  SELECT * FROM {{loadable_listings}}
), listing AS (
  SELECT * FROM {{dim_listing_scd2}}
), host AS (
  SELECT * FROM {{dim_host_scd2}}
), moments AS (
  SELECT DISTINCT b.id AS listing_id, CAST(l.load_date AS TIMESTAMP) AS t
  FROM batch b, (SELECT DISTINCT load_date FROM listing_feed) l
  WHERE l.load_date >= (SELECT min(load_date) FROM batch f WHERE f.id = b.id)
), held AS (
  SELECT m.listing_id, m.t, v.version AS listing_version, v.name, b.host_id, h.version AS host_version, h.host_name
  FROM moments m
  ASOF JOIN batch b ON b.id = m.listing_id AND m.t >= b.load_date
  JOIN listing v ON v.listing_id = m.listing_id AND v.effective_from <= m.t AND (v.effective_to > m.t OR v.effective_to IS NULL)
  JOIN host h ON h.host_id = b.host_id AND h.effective_from <= m.t AND (h.effective_to > m.t OR h.effective_to IS NULL)
), changes AS (
  SELECT *, coalesce((listing_version, host_id, host_version) = lag((listing_version, host_id, host_version)) OVER w, false) AS same
  FROM held WINDOW w AS (PARTITION BY listing_id ORDER BY t)
)
SELECT listing_id, t AS valid_from, lead(t) OVER (PARTITION BY listing_id ORDER BY t) AS valid_to,
  listing_version, name, host_id, host_version, host_name
FROM changes WHERE NOT same
