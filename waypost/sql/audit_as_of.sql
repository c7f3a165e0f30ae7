-- Last audited image of each resource at 2017-01-01, unless it was a delete.
SELECT resource, resource_id, audit_id, audit_type, timestamp, entity FROM (
  SELECT *, row_number() OVER (PARTITION BY resource, resource_id ORDER BY timestamp DESC, audit_id DESC) AS rn
  FROM audits WHERE timestamp <= TIMESTAMP '2017-01-01 00:00:00')
WHERE rn = 1 AND audit_type <> 'delete'
