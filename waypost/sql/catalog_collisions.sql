-- Colliding pairs of stored paths by the literal pairwise test.
WITH p AS (SELECT path_id, uri, list_distinct(host_ids) AS h, has_star FROM paths)
SELECT a.path_id AS path_id_a, b.path_id AS path_id_b
FROM p a JOIN p b ON a.path_id < b.path_id
WHERE (a.uri = b.uri OR (a.has_star AND starts_with(b.uri, a.uri)) OR (b.has_star AND starts_with(a.uri, b.uri)))
  AND (len(a.h) = 0 OR len(b.h) = 0 OR len(list_intersect(a.h, b.h)) > 0)
