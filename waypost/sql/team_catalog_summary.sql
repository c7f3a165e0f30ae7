-- Paths, routes and active routes per owning team.
SELECT p.owned_by_team, count(DISTINCT p.path_id) AS paths, count(r.route_id) AS routes,
       count(CASE WHEN r.activate_at < TIMESTAMP '2018-06-01 00:00:00'
                   AND (r.disable_at IS NULL OR r.disable_at > TIMESTAMP '2018-06-01 00:00:00') THEN 1 END) AS active_routes
FROM paths p LEFT JOIN routes r ON r.path_id = p.path_id
GROUP BY p.owned_by_team
