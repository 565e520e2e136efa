WITH t AS (
  SELECT user_id, device_type, CAST(coalesce(sum(secs_elapsed), 0) AS DOUBLE) AS total_secs
  FROM web_sessions WHERE user_id IS NOT NULL AND device_type IS NOT NULL GROUP BY user_id, device_type),
r AS (SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY total_secs DESC) AS rk FROM t),
p AS (SELECT user_id, device_type AS primary_device, total_secs AS primary_secs FROM r WHERE rk = 1),
s AS (SELECT user_id, device_type AS secondary_device, total_secs AS secondary_secs FROM r WHERE rk = 2)
SELECT coalesce(p.user_id, s.user_id) AS user_id, primary_device, primary_secs, secondary_device, secondary_secs
FROM p FULL OUTER JOIN s ON p.user_id = s.user_id
