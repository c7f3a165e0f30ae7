-- Names held by a stored route and by a tombstone.
WITH live AS (SELECT name, count(*) AS live_routes FROM routes GROUP BY name),
dead AS (SELECT name, count(*) AS tombstones, max(deleted_at) AS last_deleted_at FROM deleted_routes GROUP BY name)
SELECT l.name, l.live_routes, d.tombstones, d.last_deleted_at FROM live l JOIN dead d ON l.name = d.name
