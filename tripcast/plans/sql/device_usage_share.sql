WITH p AS (
  SELECT device_type, count(DISTINCT user_id) AS users, count(*) AS rows,
         CAST(coalesce(sum(secs_elapsed), 0) AS DOUBLE) AS total_secs
  FROM web_sessions GROUP BY device_type),
a AS (SELECT coalesce(sum(secs_elapsed), 0) AS s FROM web_sessions)
SELECT device_type, users, rows, total_secs, CASE WHEN a.s = 0 THEN 0.0 ELSE total_secs / a.s END AS secs_share
FROM p, a
