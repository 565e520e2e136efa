WITH acc AS (
  SELECT * FROM train_users
  UNION ALL BY NAME
  SELECT * FROM test_users t WHERE NOT EXISTS (SELECT 1 FROM train_users r WHERE r.id = t.id)),
clean AS (
  SELECT *, coalesce(strptime(date_account_created, '%Y-%m-%d'),
                     strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S')) AS c,
            strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') AS a,
            CASE WHEN age > 15 AND age < 90 AND NOT isnan(age) THEN age ELSE -1.0 END AS clean_age,
            coalesce(first_affiliate_tracked, '-1') AS tracked
  FROM acc),
pairs AS (
  SELECT id, 'gender' AS col, 0 AS pos, gender AS value FROM clean
  UNION ALL SELECT id, 'signup_method', 1, signup_method FROM clean
  UNION ALL SELECT id, 'signup_flow', 2, CAST(signup_flow AS VARCHAR) FROM clean
  UNION ALL SELECT id, 'language', 3, language FROM clean
  UNION ALL SELECT id, 'affiliate_channel', 4, affiliate_channel FROM clean
  UNION ALL SELECT id, 'affiliate_provider', 5, affiliate_provider FROM clean
  UNION ALL SELECT id, 'first_affiliate_tracked', 6, tracked FROM clean
  UNION ALL SELECT id, 'signup_app', 7, signup_app FROM clean
  UNION ALL SELECT id, 'first_device_type', 8, first_device_type FROM clean
  UNION ALL SELECT id, 'first_browser', 9, first_browser FROM clean),
vocab AS (
  SELECT col, pos, value, lower(translate(coalesce(value, 'nan'), ' /()-', '__')) AS slug, count(*) AS accounts FROM pairs GROUP BY col, pos, value),
named AS (SELECT *, substring(col, 1, 5) || '_' || substring(slug, 1, 10) AS short_name FROM vocab),
owners AS (
  SELECT *, row_number() OVER (PARTITION BY short_name ORDER BY pos DESC, (value IS NULL) DESC, value DESC) = 1 AS wins
  FROM named)
SELECT col AS "column", value, slug, short_name, col || '_' || slug AS full_name, accounts FROM named
