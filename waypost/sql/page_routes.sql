-- First page of 1000 routes in id order.
SELECT * FROM routes ORDER BY route_id LIMIT 1000 OFFSET 0
