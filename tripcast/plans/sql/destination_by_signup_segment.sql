WITH c AS (SELECT signup_method, signup_app, country_destination AS label, count(*) AS accounts
           FROM train_users GROUP BY ALL)
SELECT signup_method, signup_app, label, accounts,
       accounts / sum(accounts) OVER (PARTITION BY signup_method, signup_app) AS share
FROM c
