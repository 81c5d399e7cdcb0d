-- Host versions after host 77001 had its name erased.
SELECT host_id, version, CASE WHEN host_id <> 77001 THEN host_name END AS host_name, effective_from, effective_to, is_current
FROM {{dim_host_scd2}}
