-- Host dimension: entries whose value is a 32-bit decimal integer; the least name per id.
SELECT CAST(value AS BIGINT) AS host_id, min(name) AS name
  FROM host_entries
  WHERE regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) BETWEEN -2147483648 AND 2147483647
  GROUP BY 1
