WITH accounts AS (
  SELECT id, age FROM train_users
  UNION ALL
  SELECT id, age FROM test_users t WHERE NOT EXISTS (SELECT 1 FROM train_users r WHERE r.id = t.id)),
t AS (
  SELECT user_id, device_type, CAST(coalesce(sum(secs_elapsed), 0) AS DOUBLE) AS total_secs
  FROM web_sessions WHERE user_id IS NOT NULL AND device_type IS NOT NULL GROUP BY user_id, device_type),
r AS (SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY total_secs DESC) AS rk FROM t),
prof AS (
  SELECT user_id,
         min(device_type) FILTER (WHERE rk = 1) AS primary_device, max(total_secs) FILTER (WHERE rk = 1) AS primary_secs,
         min(device_type) FILTER (WHERE rk = 2) AS secondary_device, max(total_secs) FILTER (WHERE rk = 2) AS secondary_secs
  FROM r GROUP BY user_id)
SELECT a.id, CASE WHEN a.age > 15 AND a.age < 90 AND NOT isnan(a.age) THEN a.age ELSE -1.0 END AS age,
       p.primary_device, coalesce(p.primary_secs, 0.0) AS primary_secs,
       p.secondary_device, coalesce(p.secondary_secs, 0.0) AS secondary_secs
FROM accounts a LEFT JOIN prof p ON a.id = p.user_id
