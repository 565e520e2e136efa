WITH acc AS (
  SELECT id, age, gender FROM train_users
  UNION ALL
  SELECT id, age, gender FROM test_users t WHERE NOT EXISTS (SELECT 1 FROM train_users r WHERE r.id = t.id)),
p AS (
  SELECT id, lower(gender) AS sex, least(CAST(floor(age) AS INTEGER) // 5, 20) AS band FROM acc
  WHERE age > 15 AND age < 90 AND NOT isnan(age) AND gender IN ('MALE', 'FEMALE')),
b AS (
  SELECT lower(gender) AS sex, CAST(regexp_extract(age_bucket, '^(\d+)', 1) AS INTEGER) // 5 AS band,
         country_destination, age_bucket, population_in_thousands,
         population_in_thousands / sum(population_in_thousands) OVER (PARTITION BY country_destination, gender) AS share
  FROM age_gender_bkts)
SELECT p.id, b.country_destination, b.age_bucket, b.population_in_thousands, b.share
FROM p JOIN b ON p.sex = b.sex AND p.band = b.band
