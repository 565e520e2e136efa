WITH sc AS (SELECT id, signup_app, first_device_type FROM test_users t WHERE NOT EXISTS (SELECT 1 FROM train_users r WHERE r.id = t.id)),
labels AS (SELECT DISTINCT country_destination AS label FROM train_users),
cnt AS (SELECT signup_app, country_destination AS label, count(*) AS c FROM train_users GROUP BY ALL),
tot AS (SELECT signup_app, count(*) AS n FROM train_users GROUP BY ALL),
apps AS (SELECT DISTINCT signup_app FROM sc),
scored AS (
  SELECT a.signup_app, l.label, coalesce(cnt.c / tot.n, 0.0) AS p
  FROM apps a CROSS JOIN labels l
  LEFT JOIN cnt ON cnt.signup_app = a.signup_app AND cnt.label = l.label
  LEFT JOIN tot ON tot.signup_app = a.signup_app),
ranked AS (SELECT *, row_number() OVER (PARTITION BY signup_app ORDER BY p DESC, label DESC) AS rk FROM scored)
SELECT sc.id, CAST(rk AS INTEGER) AS rank, label AS country, p AS probability
FROM sc JOIN ranked r ON r.signup_app = sc.signup_app WHERE rk <= 5
