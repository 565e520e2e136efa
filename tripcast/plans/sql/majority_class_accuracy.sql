WITH c AS (SELECT country_destination AS label, count(*) AS accounts FROM train_users GROUP BY 1),
n AS (SELECT count(*) AS total FROM train_users)
SELECT label, accounts, total, accounts / total AS accuracy FROM c, n ORDER BY accounts DESC, label LIMIT 1
