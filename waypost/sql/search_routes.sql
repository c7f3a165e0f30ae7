-- Routes of team_yosi or team_mihami whose path URI contains /v2/.
SELECT r.route_id, r.name, r.path_id, p.uri, p.owned_by_team, r.description, r.activate_at, r.disable_at
FROM routes r JOIN paths p ON r.path_id = p.path_id
WHERE p.owned_by_team IN ('team_yosi', 'team_mihami') AND p.uri LIKE '%/v2/%'
