-- Live routes with their paths, plus every tombstone row padded with nulls.
SELECT r.route_id, r.name, r.path_id, r.activate_at, r.created_at, r.updated_at, p.updated_at AS path_updated_at,
       r.disable_at, CAST(NULL AS TIMESTAMP) AS deleted_at
FROM routes r JOIN paths p ON r.path_id = p.path_id
UNION ALL
SELECT NULL, name, NULL, NULL, NULL, NULL, NULL, NULL, deleted_at FROM deleted_routes
