-- Path and owner of each route named by a route delete.
WITH ids AS (SELECT DISTINCT target_id AS route_id FROM delete_requests WHERE kind = 'route'),
owner AS (SELECT r.route_id, p.path_id, p.owned_by_team FROM routes r JOIN paths p ON r.path_id = p.path_id)
SELECT i.route_id, o.path_id, o.owned_by_team, CASE WHEN o.path_id IS NULL THEN 'RNF' END AS code
FROM ids i LEFT JOIN owner o ON o.route_id = i.route_id
