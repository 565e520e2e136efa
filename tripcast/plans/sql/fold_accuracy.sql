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
seg AS (SELECT fold, signup_app, label AS pred FROM (
          SELECT *, row_number() OVER (PARTITION BY fold, signup_app ORDER BY c DESC, label DESC) AS rn FROM other)
        WHERE rn = 1),
fb AS (SELECT fold, label AS pred FROM (
         SELECT fold, label, row_number() OVER (PARTITION BY fold ORDER BY sum(c) DESC, label DESC) AS rn
         FROM other GROUP BY fold, label) WHERE rn = 1),
scored AS (SELECT a.fold, CAST(coalesce(seg.pred, fb.pred) = a.label AS INTEGER) AS ok
           FROM acc a LEFT JOIN seg ON seg.fold = a.fold AND seg.signup_app = a.signup_app
           LEFT JOIN fb ON fb.fold = a.fold),
pf AS (SELECT fold, count(*) AS accounts, CAST(sum(ok) AS BIGINT) AS correct, sum(ok) / count(*) AS accuracy
       FROM scored GROUP BY fold)
SELECT fold, accounts, correct, accuracy FROM pf
UNION ALL
SELECT NULL, CAST(sum(accounts) AS BIGINT), CAST(sum(correct) AS BIGINT), avg(accuracy) FROM pf
