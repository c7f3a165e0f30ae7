-- Listed host ids that the host dimension does not know.
WITH hosts AS (SELECT CAST(value AS BIGINT) AS host_id, min(name) AS name
  FROM host_entries
  WHERE regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) BETWEEN -2147483648 AND 2147483647
  GROUP BY 1),
e AS (
  SELECT DISTINCT table_name, id, host_id FROM (
    SELECT 'paths' AS table_name, path_id AS id, unnest(host_ids) AS host_id FROM paths
    UNION ALL SELECT 'routes', route_id, unnest(host_ids) FROM routes))
SELECT e.table_name, e.id, e.host_id FROM e WHERE NOT EXISTS (SELECT 1 FROM hosts h WHERE h.host_id = e.host_id)
