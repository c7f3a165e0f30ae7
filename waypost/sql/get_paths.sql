-- Path look-up for the targets of path patches and path deletes.
WITH ids AS (
  SELECT target_id AS path_id FROM patch_requests WHERE kind = 'path'
  UNION SELECT target_id FROM delete_requests WHERE kind = 'path')
SELECT i.path_id, p.uri, p.owned_by_team, CASE WHEN p.path_id IS NULL THEN 'PNF' END AS code
FROM ids i LEFT JOIN paths p ON p.path_id = i.path_id
