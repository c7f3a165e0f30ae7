-- Routes already disabled at 2018-06-01.
SELECT route_id, name, disable_at FROM routes WHERE disable_at <= TIMESTAMP '2018-06-01 00:00:00'
