SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code, accounts
FROM (SELECT country_destination AS label, count(*) AS accounts FROM train_users GROUP BY 1)
