-- Paths referenced by at least one route, with the number of such routes.
SELECT p.path_id, count(*) AS routes FROM paths p JOIN routes r ON r.path_id = p.path_id GROUP BY p.path_id
