-- Required columns each dropped listings file's header carries or lacks.
WITH f AS (
  SELECT file_name, kind, CASE WHEN starts_with(hex(body), 'EFBBBF') THEN substr(hex(body), 7) ELSE hex(body) END AS hx
  FROM feed_files
), h AS (
  SELECT file_name, kind, decode(unhex(regexp_extract(hx, '^((?:[0-9A-F]{2})*?)(?:0A|$)', 1))) AS line FROM f
), n AS (
  SELECT file_name, kind, list_transform(string_split(rtrim(line, chr(13)), ','), lambda x: lower(trim(x))) AS names FROM h
)
SELECT file_name, ['id', 'host_id', 'neighbourhood', 'room_type'] AS required,
  list_filter(['id', 'host_id', 'neighbourhood', 'room_type'], lambda r: NOT list_contains(names, r)) AS missing,
  len(list_filter(['id', 'host_id', 'neighbourhood', 'room_type'], lambda r: NOT list_contains(names, r))) = 0 AS pass
FROM n WHERE kind = 'listings'
