SELECT country_destination, gender, age_bucket,
       CAST(CAST(regexp_extract(age_bucket, '^(\d+)', 1) AS INTEGER) // 5 AS INTEGER) AS band,
       population_in_thousands,
       population_in_thousands / sum(population_in_thousands) OVER (PARTITION BY country_destination, gender) AS share
FROM age_gender_bkts
