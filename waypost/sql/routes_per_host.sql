-- Active routes per known host, counting each route once per host.
WITH hosts AS (SELECT CAST(value AS BIGINT) AS host_id, min(name) AS name
  FROM host_entries
  WHERE regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) BETWEEN -2147483648 AND 2147483647
  GROUP BY 1),
act AS (
  SELECT r.route_id, CASE WHEN len(coalesce(r.host_ids, [])) > 0 THEN r.host_ids ELSE p.host_ids END AS h
  FROM routes r JOIN paths p ON r.path_id = p.path_id
  WHERE r.activate_at < TIMESTAMP '2018-06-01 00:00:00'
    AND (r.disable_at IS NULL OR r.disable_at > TIMESTAMP '2018-06-01 00:00:00')),
ex AS (SELECT DISTINCT route_id, host_id FROM (SELECT route_id, unnest(h) AS host_id FROM act))
SELECT hosts.host_id, hosts.name, count(ex.route_id) AS active_routes
FROM hosts LEFT JOIN ex ON ex.host_id = hosts.host_id
GROUP BY hosts.host_id, hosts.name
