WITH tu AS (
  SELECT 'train_users' AS "table", count(*) AS rows,
    [count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE date_account_created IS NULL),
     count(*) FILTER (WHERE timestamp_first_active IS NULL), count(*) FILTER (WHERE date_first_booking IS NULL),
     count(*) FILTER (WHERE gender IS NULL), count(*) FILTER (WHERE age IS NULL OR isnan(age)),
     count(*) FILTER (WHERE signup_method IS NULL), count(*) FILTER (WHERE signup_flow IS NULL),
     count(*) FILTER (WHERE language IS NULL), count(*) FILTER (WHERE affiliate_channel IS NULL),
     count(*) FILTER (WHERE affiliate_provider IS NULL), count(*) FILTER (WHERE first_affiliate_tracked IS NULL),
     count(*) FILTER (WHERE signup_app IS NULL), count(*) FILTER (WHERE first_device_type IS NULL),
     count(*) FILTER (WHERE first_browser IS NULL), count(*) FILTER (WHERE country_destination IS NULL)] AS nulls,
    ['id', 'date_account_created', 'timestamp_first_active', 'date_first_booking', 'gender', 'age', 'signup_method',
     'signup_flow', 'language', 'affiliate_channel', 'affiliate_provider', 'first_affiliate_tracked', 'signup_app',
     'first_device_type', 'first_browser', 'country_destination'] AS cols
  FROM train_users),
te AS (
  SELECT 'test_users' AS "table", count(*) AS rows,
    [count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE date_account_created IS NULL),
     count(*) FILTER (WHERE timestamp_first_active IS NULL), count(*) FILTER (WHERE date_first_booking IS NULL),
     count(*) FILTER (WHERE gender IS NULL), count(*) FILTER (WHERE age IS NULL OR isnan(age)),
     count(*) FILTER (WHERE signup_method IS NULL), count(*) FILTER (WHERE signup_flow IS NULL),
     count(*) FILTER (WHERE language IS NULL), count(*) FILTER (WHERE affiliate_channel IS NULL),
     count(*) FILTER (WHERE affiliate_provider IS NULL), count(*) FILTER (WHERE first_affiliate_tracked IS NULL),
     count(*) FILTER (WHERE signup_app IS NULL), count(*) FILTER (WHERE first_device_type IS NULL),
     count(*) FILTER (WHERE first_browser IS NULL)] AS nulls,
    ['id', 'date_account_created', 'timestamp_first_active', 'date_first_booking', 'gender', 'age', 'signup_method',
     'signup_flow', 'language', 'affiliate_channel', 'affiliate_provider', 'first_affiliate_tracked', 'signup_app',
     'first_device_type', 'first_browser'] AS cols
  FROM test_users),
ws AS (
  SELECT 'web_sessions' AS "table", count(*) AS rows,
    [count(*) FILTER (WHERE user_id IS NULL), count(*) FILTER (WHERE action IS NULL),
     count(*) FILTER (WHERE action_type IS NULL), count(*) FILTER (WHERE action_detail IS NULL),
     count(*) FILTER (WHERE device_type IS NULL), count(*) FILTER (WHERE secs_elapsed IS NULL OR isnan(secs_elapsed))] AS nulls,
    ['user_id', 'action', 'action_type', 'action_detail', 'device_type', 'secs_elapsed'] AS cols
  FROM web_sessions),
a AS (SELECT * FROM tu UNION ALL SELECT * FROM te UNION ALL SELECT * FROM ws)
SELECT "table", cols[i] AS "column", rows, nulls[i] AS nulls,
       CASE WHEN rows = 0 THEN 0.0 ELSE nulls[i] / rows END AS share
FROM a, LATERAL (SELECT unnest(range(1, len(cols) + 1)) AS i)
