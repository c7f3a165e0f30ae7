-- Latency statistics per endpoint timer key over distinct log rows.
WITH d AS (SELECT DISTINCT ts, method, path, status, duration_ms FROM request_log),
s AS (SELECT *, list_filter(string_split(path, '/'), lambda x: x <> '') AS segs FROM d),
k AS (
  SELECT CASE WHEN status < 200 OR status > 299 THEN 'NON2XX.ALL'
              WHEN len(segs) = 0 THEN NULL
              ELSE CAST(status AS VARCHAR) || '.' || method || '.' ||
                   CASE WHEN segs[1] = 'routes' AND len(segs) > 1 THEN 'route'
                        WHEN segs[1] = 'paths' AND len(segs) > 1 THEN 'path' ELSE segs[1] END END AS metric_key,
         duration_ms
  FROM s)
SELECT metric_key, count(*) AS count, min(duration_ms) AS min, max(duration_ms) AS max,
       avg(duration_ms) AS mean, stddev_pop(duration_ms) AS stddev,
       quantile_cont(duration_ms, 0.5) AS p50, quantile_cont(duration_ms, 0.75) AS p75,
       quantile_cont(duration_ms, 0.95) AS p95, quantile_cont(duration_ms, 0.98) AS p98,
       quantile_cont(duration_ms, 0.99) AS p99, quantile_cont(duration_ms, 0.999) AS p999
FROM k WHERE metric_key IS NOT NULL GROUP BY metric_key
