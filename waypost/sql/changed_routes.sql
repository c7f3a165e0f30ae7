-- Changes since 2018-05-01 as seen at 2018-06-01, classified.
WITH j AS (
  SELECT r.route_id, r.name, r.activate_at, r.created_at, r.updated_at, p.updated_at AS path_updated_at
  FROM routes r JOIN paths p ON r.path_id = p.path_id
  WHERE r.activate_at < TIMESTAMP '2018-06-01 00:00:00'
    AND (r.activate_at > TIMESTAMP '2018-05-01 00:00:00' OR r.updated_at > TIMESTAMP '2018-05-01 00:00:00'
         OR p.updated_at > TIMESTAMP '2018-05-01 00:00:00')
)
SELECT CASE WHEN updated_at > created_at OR path_updated_at > created_at THEN 'update'
            WHEN activate_at > created_at THEN 'activate' ELSE 'create' END AS type,
       name,
       CASE WHEN updated_at > created_at OR path_updated_at > created_at THEN greatest(updated_at, path_updated_at)
            WHEN activate_at > created_at THEN activate_at ELSE created_at END AS timestamp,
       route_id
FROM j
UNION ALL
SELECT 'delete', name, deleted_at, NULL FROM deleted_routes WHERE deleted_at > TIMESTAMP '2018-05-01 00:00:00'
