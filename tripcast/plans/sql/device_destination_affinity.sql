WITH t AS (
  SELECT user_id, device_type, CAST(coalesce(sum(secs_elapsed), 0) AS DOUBLE) AS total_secs
  FROM web_sessions WHERE user_id IS NOT NULL AND device_type IS NOT NULL GROUP BY user_id, device_type),
r AS (SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY total_secs DESC) AS rk FROM t),
p AS (SELECT user_id, min(device_type) AS primary_device FROM r WHERE rk = 1 GROUP BY user_id),
c AS (SELECT p.primary_device, u.country_destination AS label, count(*) AS accounts
      FROM train_users u LEFT JOIN p ON p.user_id = u.id GROUP BY ALL)
SELECT primary_device, label, accounts, accounts / sum(accounts) OVER (PARTITION BY primary_device) AS share FROM c
