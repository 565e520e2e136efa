WITH sc AS (SELECT id, signup_app, first_device_type FROM test_users t WHERE NOT EXISTS (SELECT 1 FROM train_users r WHERE r.id = t.id)),
lc AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code
       FROM (SELECT DISTINCT country_destination AS label FROM train_users)),
cnt AS (SELECT first_device_type, country_destination AS label, count(*) AS c FROM train_users GROUP BY ALL),
tot AS (SELECT first_device_type, count(*) AS n FROM train_users GROUP BY ALL),
scored AS (
  SELECT sc.id, lc.code, lc.label, coalesce(cnt.c / tot.n, 0.0) AS p
  FROM sc CROSS JOIN lc
  LEFT JOIN cnt ON cnt.first_device_type = sc.first_device_type AND cnt.label = lc.label
  LEFT JOIN tot ON tot.first_device_type = sc.first_device_type),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY p DESC, code DESC) AS rk FROM scored)
SELECT id, CAST(rk AS INTEGER) AS rank, code, label, p AS probability FROM ranked WHERE rk <= 3
