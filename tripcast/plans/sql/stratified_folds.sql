WITH folds AS (
  SELECT id, label, CAST(CASE WHEN rk < extra * (base + 1) THEN rk // (base + 1)
                              ELSE extra + (rk - extra * (base + 1)) // base END AS INTEGER) AS fold
  FROM (SELECT *, n // 3 AS base, n % 3 AS extra FROM (
          SELECT id, country_destination AS label,
                 row_number() OVER (PARTITION BY country_destination ORDER BY id) - 1 AS rk,
                 count(*) OVER (PARTITION BY country_destination) AS n
          FROM train_users)))
SELECT id, label, fold FROM folds
