WITH folds AS (
  SELECT id, label, CAST(CASE WHEN rk < extra * (base + 1) THEN rk // (base + 1)
                              ELSE extra + (rk - extra * (base + 1)) // base END AS INTEGER) AS fold
  FROM (SELECT *, n // 3 AS base, n % 3 AS extra FROM (
          SELECT id, country_destination AS label,
                 row_number() OVER (PARTITION BY country_destination ORDER BY id) - 1 AS rk,
                 count(*) OVER (PARTITION BY country_destination) AS n
          FROM train_users))),
acc AS (
  SELECT * FROM train_users
  UNION ALL BY NAME
  SELECT * FROM test_users t WHERE NOT EXISTS (SELECT 1 FROM train_users r WHERE r.id = t.id)),
pairs AS (
  SELECT id, 'gender' AS attribute, CAST(gender AS VARCHAR) AS value FROM acc
  UNION ALL SELECT id, 'signup_method' AS attribute, CAST(signup_method AS VARCHAR) AS value FROM acc
  UNION ALL SELECT id, 'signup_flow' AS attribute, CAST(signup_flow AS VARCHAR) AS value FROM acc
  UNION ALL SELECT id, 'language' AS attribute, CAST(language AS VARCHAR) AS value FROM acc
  UNION ALL SELECT id, 'affiliate_channel' AS attribute, CAST(affiliate_channel AS VARCHAR) AS value FROM acc
  UNION ALL SELECT id, 'affiliate_provider' AS attribute, CAST(affiliate_provider AS VARCHAR) AS value FROM acc
  UNION ALL SELECT id, 'first_affiliate_tracked' AS attribute, coalesce(first_affiliate_tracked, '-1') AS value FROM acc
  UNION ALL SELECT id, 'signup_app' AS attribute, CAST(signup_app AS VARCHAR) AS value FROM acc
  UNION ALL SELECT id, 'first_device_type' AS attribute, CAST(first_device_type AS VARCHAR) AS value FROM acc
  UNION ALL SELECT id, 'first_browser' AS attribute, CAST(first_browser AS VARCHAR) AS value FROM acc),
known AS (SELECT attribute, value, fold, count(*) AS n, count(*) FILTER (label <> 'NDF') AS b
          FROM pairs JOIN folds USING (id) GROUP BY ALL),
seen AS (SELECT p.id, p.attribute, CAST(coalesce(sum(k.n), 0) AS BIGINT) AS matches, CAST(coalesce(sum(k.b), 0) AS BIGINT) AS booked
         FROM pairs p LEFT JOIN folds f ON p.id = f.id
         LEFT JOIN known k ON p.attribute = k.attribute AND p.value IS NOT DISTINCT FROM k.value AND k.fold IS DISTINCT FROM f.fold
         GROUP BY p.id, p.attribute)
SELECT id, attribute, matches, booked, (booked + 1) / (matches + 2) AS rate FROM seen
