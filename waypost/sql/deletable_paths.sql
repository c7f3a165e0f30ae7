-- Paths no route references.
SELECT path_id, uri, owned_by_team FROM paths p WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE r.path_id = p.path_id)
