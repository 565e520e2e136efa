WITH a AS (
  SELECT country_destination AS label, age,
         CASE WHEN age > 15 AND age < 90 AND NOT isnan(age) THEN age END AS valid FROM train_users)
SELECT label, count(*) AS accounts, count(valid) AS valid_ages, avg(valid) AS avg_age, min(valid) AS min_age,
       max(valid) AS max_age, count(*) FILTER (WHERE age IS NULL) AS missing_age,
       count(*) FILTER (WHERE age IS NOT NULL AND valid IS NULL) AS implausible_age
FROM a GROUP BY label
