WITH s AS (SELECT timestamp_first_active FROM train_users UNION ALL SELECT timestamp_first_active FROM test_users)
SELECT CAST(strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') AS DATE) AS day, count(*) AS accounts
FROM s GROUP BY 1
