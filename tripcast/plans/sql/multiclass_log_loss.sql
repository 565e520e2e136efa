WITH folds AS (
  SELECT id, label, CAST(CASE WHEN rk < extra * (base + 1) THEN rk // (base + 1)
                              ELSE extra + (rk - extra * (base + 1)) // base END AS INTEGER) AS fold
  FROM (SELECT *, n // 3 AS base, n % 3 AS extra FROM (
          SELECT id, country_destination AS label,
                 row_number() OVER (PARTITION BY country_destination ORDER BY id) - 1 AS rk,
                 count(*) OVER (PARTITION BY country_destination) AS n
          FROM train_users))),
acc AS (SELECT f.id, f.label, f.fold, u.signup_app FROM folds f JOIN train_users u ON u.id = f.id),
fl AS (SELECT * FROM (VALUES (0), (1), (2)) v(fold)),
other AS (SELECT fl.fold, a.signup_app, a.label, count(*) AS c FROM fl JOIN acc a ON a.fold <> fl.fold GROUP BY ALL),
segn AS (SELECT fold, signup_app, sum(c) AS n FROM other GROUP BY ALL),
k AS (SELECT count(DISTINCT country_destination) AS k FROM train_users),
loss AS (
  SELECT a.fold, -ln(greatest((coalesce(o.c, 0) + 1) / (coalesce(s.n, 0) + k.k), 1e-15)) AS l
  FROM acc a CROSS JOIN k
  LEFT JOIN other o ON o.fold = a.fold AND o.signup_app = a.signup_app AND o.label = a.label
  LEFT JOIN segn s ON s.fold = a.fold AND s.signup_app = a.signup_app)
SELECT fold, count(*) AS accounts, avg(l) AS log_loss FROM loss GROUP BY fold
UNION ALL
SELECT NULL, count(*), avg(l) FROM loss
