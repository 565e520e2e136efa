WITH accounts AS (
  SELECT id, date_account_created, timestamp_first_active FROM train_users
  UNION ALL
  SELECT id, date_account_created, timestamp_first_active FROM test_users t
  WHERE NOT EXISTS (SELECT 1 FROM train_users r WHERE r.id = t.id)),
parsed AS (
  SELECT id,
         coalesce(strptime(date_account_created, '%Y-%m-%d'),
                  strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S')) AS c,
         strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') AS a
  FROM accounts)
SELECT id,
       CAST(isodow(c) - 1 AS INTEGER) AS day_account_created, CAST(month(c) AS INTEGER) AS month_account_created,
       CAST(quarter(c) AS INTEGER) AS quarter_account_created, CAST(year(c) AS INTEGER) AS year_account_created,
       CAST(hour(a) AS INTEGER) AS hour_first_active, CAST(isodow(a) - 1 AS INTEGER) AS day_first_active,
       CAST(day(a) AS INTEGER) AS dom_first_active, CAST(month(a) AS INTEGER) AS month_first_active,
       CAST(quarter(a) AS INTEGER) AS quarter_first_active, CAST(year(a) AS INTEGER) AS year_first_active
FROM parsed
