-- Rows per catalog table.
SELECT 'paths' AS table_name, count(*) AS rows FROM paths
UNION ALL SELECT 'routes', count(*) FROM routes
UNION ALL SELECT 'deleted_routes', count(*) FROM deleted_routes
UNION ALL SELECT 'audits', count(*) FROM audits
UNION ALL SELECT 'host_entries', count(*) FROM host_entries
