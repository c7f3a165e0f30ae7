-- Changes per user, resource and change type.
SELECT user_id, resource, audit_type, count(*) AS changes, min(timestamp) AS first_at, max(timestamp) AS last_at
FROM audits GROUP BY ALL
