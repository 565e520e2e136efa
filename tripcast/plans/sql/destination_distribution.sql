SELECT country_destination AS label, count(*) AS accounts, count(*) / (SELECT count(*) FROM train_users) AS share
FROM train_users GROUP BY 1
