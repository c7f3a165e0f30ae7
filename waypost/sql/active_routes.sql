-- Routes in force at 2018-06-01: strictly after activation, strictly before disabling.
SELECT r.route_id, r.name, p.uri,
       CASE WHEN len(coalesce(r.host_ids, [])) > 0 THEN r.host_ids ELSE p.host_ids END AS host_ids,
       p.has_star, p.is_regex, r.route_json, r.uses_common_filters, r.activate_at, r.disable_at
FROM routes r JOIN paths p ON r.path_id = p.path_id
WHERE r.activate_at < TIMESTAMP '2018-06-01 00:00:00'
  AND (r.disable_at IS NULL OR r.disable_at > TIMESTAMP '2018-06-01 00:00:00')
