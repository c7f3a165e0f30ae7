-- Every route joined to its path.
SELECT r.route_id, r.name, r.path_id, r.host_ids AS route_host_ids, p.uri, p.host_ids AS path_host_ids,
       p.owned_by_team, p.has_star, p.is_regex, r.activate_at, r.disable_at, r.created_at, r.updated_at,
       p.updated_at AS path_updated_at
FROM routes r JOIN paths p ON r.path_id = p.path_id
