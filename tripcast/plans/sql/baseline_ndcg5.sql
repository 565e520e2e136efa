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
labels AS (SELECT DISTINCT country_destination AS label FROM train_users),
fa AS (SELECT DISTINCT fold, signup_app FROM acc),
allc AS (SELECT fa.fold, fa.signup_app, l.label, coalesce(o.c, 0) AS c
         FROM fa CROSS JOIN labels l
         LEFT JOIN other o ON o.fold = fa.fold AND o.signup_app = fa.signup_app AND o.label = l.label),
rk AS (SELECT *, row_number() OVER (PARTITION BY fold, signup_app ORDER BY c DESC, label DESC) AS r FROM allc),
g AS (SELECT a.fold, CASE WHEN rk.r <= 5 THEN 1.0 / log2(rk.r + 1) ELSE 0.0 END AS gain
      FROM acc a JOIN rk ON rk.fold = a.fold AND rk.signup_app = a.signup_app AND rk.label = a.label)
SELECT fold, count(*) AS accounts, avg(gain) AS ndcg5 FROM g GROUP BY fold
UNION ALL
SELECT NULL, count(*), avg(gain) FROM g
