-- Route look-up for the targets of route patches.
WITH ids AS (SELECT DISTINCT target_id AS route_id FROM patch_requests WHERE kind = 'route')
SELECT i.route_id, r.name, r.path_id, CASE WHEN r.route_id IS NULL THEN 'RNF' END AS code
FROM ids i LEFT JOIN routes r ON r.route_id = i.route_id
