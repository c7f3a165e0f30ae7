-- The audit trail as stored.
SELECT * FROM audits
