-- Routes that become active after 2018-06-01 and stay active for some time.
SELECT route_id, name, activate_at FROM routes
WHERE activate_at >= TIMESTAMP '2018-06-01 00:00:00' AND (disable_at IS NULL OR disable_at > activate_at)
