WITH c AS (SELECT language, country_destination AS label, count(*) AS accounts FROM train_users GROUP BY ALL)
SELECT language, label, accounts, accounts / sum(accounts) OVER (PARTITION BY language) AS share FROM c
