WITH polls AS (
  SELECT try_cast(path[17:] AS timestamp) AS cursor, ts FROM (SELECT DISTINCT * FROM request_log)
  WHERE method = 'GET' AND status BETWEEN 200 AND 299
    AND regexp_full_match(path, '/updated-routes/[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?')
), changes AS (
  SELECT route_id, name, greatest(activate_at, r.updated_at, p.updated_at) AS changed_at FROM routes r JOIN paths p USING (path_id)
  UNION ALL SELECT DISTINCT NULL, name, deleted_at FROM deleted_routes
)
SELECT route_id, name, changed_at, min(ts) AS delivered_at, count(ts) AS polls
FROM changes LEFT JOIN polls ON cursor < changed_at AND changed_at < ts
WHERE changed_at >= TIMESTAMP '2018-05-01' AND changed_at < TIMESTAMP '2018-06-01'
GROUP BY ALL
