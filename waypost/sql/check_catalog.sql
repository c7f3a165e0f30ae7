-- Rows that break the catalog's constraints.
SELECT 'paths' AS table_name, 'duplicate_id' AS "check", CAST(path_id AS VARCHAR) AS value, count(*) AS rows
FROM paths WHERE path_id IS NOT NULL GROUP BY path_id HAVING count(*) > 1
UNION ALL
SELECT 'routes', 'duplicate_id', CAST(route_id AS VARCHAR), count(*) FROM routes WHERE route_id IS NOT NULL GROUP BY route_id HAVING count(*) > 1
UNION ALL
SELECT 'audits', 'duplicate_id', CAST(audit_id AS VARCHAR), count(*) FROM audits WHERE audit_id IS NOT NULL GROUP BY audit_id HAVING count(*) > 1
UNION ALL
SELECT 'routes', 'duplicate_name', name, count(*) FROM routes WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'routes', 'missing_path', CAST(route_id AS VARCHAR), 1 FROM routes r
WHERE NOT EXISTS (SELECT 1 FROM paths p WHERE p.path_id = r.path_id)
UNION ALL
SELECT table_name, "check", value, count(*) FROM (
  SELECT 'paths' AS table_name, 'null_' || c AS "check", CAST(path_id AS VARCHAR) AS value FROM (
    SELECT path_id, unnest(list_filter([
      CASE WHEN path_id IS NULL THEN 'path_id' END, CASE WHEN uri IS NULL THEN 'uri' END,
      CASE WHEN host_ids IS NULL THEN 'host_ids' END, CASE WHEN owned_by_team IS NULL THEN 'owned_by_team' END,
      CASE WHEN created_by IS NULL THEN 'created_by' END, CASE WHEN created_at IS NULL THEN 'created_at' END,
      CASE WHEN updated_at IS NULL THEN 'updated_at' END, CASE WHEN has_star IS NULL THEN 'has_star' END,
      CASE WHEN is_regex IS NULL THEN 'is_regex' END], lambda x: x IS NOT NULL)) AS c FROM paths)
  UNION ALL
  SELECT 'routes', 'null_' || c, CAST(route_id AS VARCHAR) FROM (
    SELECT route_id, unnest(list_filter([
      CASE WHEN route_id IS NULL THEN 'route_id' END, CASE WHEN path_id IS NULL THEN 'path_id' END,
      CASE WHEN name IS NULL THEN 'name' END, CASE WHEN route_json IS NULL THEN 'route_json' END,
      CASE WHEN activate_at IS NULL THEN 'activate_at' END, CASE WHEN uses_common_filters IS NULL THEN 'uses_common_filters' END,
      CASE WHEN created_by IS NULL THEN 'created_by' END, CASE WHEN created_at IS NULL THEN 'created_at' END,
      CASE WHEN updated_at IS NULL THEN 'updated_at' END], lambda x: x IS NOT NULL)) AS c FROM routes)
  UNION ALL
  SELECT 'deleted_routes', 'null_' || c, name FROM (
    SELECT name, unnest(list_filter([CASE WHEN name IS NULL THEN 'name' END, CASE WHEN deleted_at IS NULL THEN 'deleted_at' END],
      lambda x: x IS NOT NULL)) AS c FROM deleted_routes)
  UNION ALL
  SELECT 'audits', 'null_' || c, CAST(audit_id AS VARCHAR) FROM (
    SELECT audit_id, unnest(list_filter([
      CASE WHEN audit_id IS NULL THEN 'audit_id' END, CASE WHEN user_id IS NULL THEN 'user_id' END,
      CASE WHEN resource IS NULL THEN 'resource' END, CASE WHEN resource_id IS NULL THEN 'resource_id' END,
      CASE WHEN audit_type IS NULL THEN 'audit_type' END, CASE WHEN timestamp IS NULL THEN 'timestamp' END,
      CASE WHEN entity IS NULL THEN 'entity' END], lambda x: x IS NOT NULL)) AS c FROM audits)
) GROUP BY ALL
