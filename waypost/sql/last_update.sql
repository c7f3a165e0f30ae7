-- Latest route or path update or tombstone.
SELECT max(t) AS last_update FROM (
  SELECT max(updated_at) AS t FROM routes
  UNION ALL SELECT max(updated_at) FROM paths
  UNION ALL SELECT max(deleted_at) FROM deleted_routes)
