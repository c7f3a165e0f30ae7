WITH trail AS (
  SELECT *, row_number() OVER (PARTITION BY resource_id ORDER BY timestamp DESC, audit_id DESC) AS back,
    first_value(entity) OVER (PARTITION BY resource_id ORDER BY audit_type = 'delete', timestamp DESC, audit_id DESC) AS image
  FROM audits WHERE resource = 'Route'
), lost AS (
  SELECT resource_id AS route_id, timestamp AS deleted_at, user_id AS deleted_by,
    CASE WHEN json_valid(image) AND image ->> '$.PATH_ID' IS NOT NULL AND image ->> '$.NAME' IS NOT NULL AND image ->> '$.ROUTE_JSON' IS NOT NULL THEN image END AS image
  FROM trail WHERE back = 1 AND audit_type = 'delete' AND timestamp > TIMESTAMP '2017-06-01' AND resource_id NOT IN (SELECT route_id FROM routes)
), named AS (
  SELECT route_id, deleted_at, deleted_by, image ->> '$.NAME' AS name, (image ->> '$.PATH_ID')::bigint AS path_id, image ->> '$.ROUTE_JSON' AS route_json FROM lost
), judged AS (
  SELECT *, CASE WHEN name IS NULL THEN 'no_image' WHEN path_id NOT IN (SELECT path_id FROM paths) THEN 'no_path' WHEN name IN (SELECT name FROM routes) THEN 'name_taken' END AS failed FROM named
)
SELECT * EXCLUDE failed, coalesce(failed, CASE WHEN EXISTS (FROM judged o WHERE o.failed IS NULL AND o.name = j.name AND (o.deleted_at, o.route_id) > (j.deleted_at, j.route_id)) THEN 'name_taken' ELSE 'restorable' END) AS status
FROM judged j
