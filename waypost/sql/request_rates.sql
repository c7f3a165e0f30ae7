-- Mean and exponentially weighted rates per key over [2018-05-01, 2018-06-01), 5-second ticks.
WITH d AS (
  SELECT DISTINCT ts, method, path, status, duration_ms FROM request_log
  WHERE ts >= TIMESTAMP '2018-05-01 00:00:00' AND ts < TIMESTAMP '2018-06-01 00:00:00'),
s AS (SELECT *, list_filter(string_split(path, '/'), lambda x: x <> '') AS segs FROM d),
k AS (
  SELECT CASE WHEN status < 200 OR status > 299 THEN 'NON2XX.ALL'
              WHEN len(segs) = 0 THEN NULL
              ELSE CAST(status AS VARCHAR) || '.' || method || '.' ||
                   CASE WHEN segs[1] = 'routes' AND len(segs) > 1 THEN 'route'
                        WHEN segs[1] = 'paths' AND len(segs) > 1 THEN 'path' ELSE segs[1] END END AS metric_key,
         floor((epoch_us(ts) - epoch_us(TIMESTAMP '2018-05-01 00:00:00')) / 5000000.0) + 1 AS tick
  FROM s),
c AS (SELECT 535680 AS n, 1 - exp(-5.0 / 60) AS a1, 1 - exp(-5.0 / 300) AS a5, 1 - exp(-5.0 / 900) AS a15)
SELECT metric_key, count(*) AS count, count(*) / 2678400.0 AS mean_rate,
       sum(CASE WHEN tick = 1 THEN pow(1 - a1, n - 1) ELSE a1 * pow(1 - a1, n - tick) END) / 5 AS m1_rate,
       sum(CASE WHEN tick = 1 THEN pow(1 - a5, n - 1) ELSE a5 * pow(1 - a5, n - tick) END) / 5 AS m5_rate,
       sum(CASE WHEN tick = 1 THEN pow(1 - a15, n - 1) ELSE a15 * pow(1 - a15, n - tick) END) / 5 AS m15_rate
FROM k, c WHERE metric_key IS NOT NULL GROUP BY metric_key
