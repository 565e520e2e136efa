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
  FROM named),
ind AS (SELECT p.id, o.short_name AS feature, 1.0 AS value
  FROM pairs p JOIN owners o ON p.col = o.col AND p.value = o.value WHERE o.wins),
num AS (
  SELECT id, 'age' AS feature, CAST(clean_age AS DOUBLE) AS value FROM clean
  UNION ALL SELECT id, 'day_account_created' AS feature, CAST(isodow(c) - 1 AS DOUBLE) AS value FROM clean
  UNION ALL SELECT id, 'month_account_created' AS feature, CAST(month(c) AS DOUBLE) AS value FROM clean
  UNION ALL SELECT id, 'quarter_account_created' AS feature, CAST(quarter(c) AS DOUBLE) AS value FROM clean
  UNION ALL SELECT id, 'year_account_created' AS feature, CAST(year(c) AS DOUBLE) AS value FROM clean
  UNION ALL SELECT id, 'hour_first_active' AS feature, CAST(hour(a) AS DOUBLE) AS value FROM clean
  UNION ALL SELECT id, 'day_first_active' AS feature, CAST(isodow(a) - 1 AS DOUBLE) AS value FROM clean
  UNION ALL SELECT id, 'month_first_active' AS feature, CAST(month(a) AS DOUBLE) AS value FROM clean
  UNION ALL SELECT id, 'quarter_first_active' AS feature, CAST(quarter(a) AS DOUBLE) AS value FROM clean
  UNION ALL SELECT id, 'year_first_active' AS feature, CAST(year(a) AS DOUBLE) AS value FROM clean
  UNION ALL SELECT id, 'created_less_active' AS feature, CAST(floor((epoch_us(c) - epoch_us(a)) / 86400000000) AS DOUBLE) AS value FROM clean),
uf AS (SELECT id, feature, value FROM (SELECT * FROM ind UNION ALL SELECT * FROM num) WHERE value IS NOT NULL AND value <> 0),
kept AS (SELECT id, country_destination AS label, c + INTERVAL 7 DAY AS cutoff FROM clean
         WHERE date_first_booking IS NULL OR strptime(date_first_booking, '%Y-%m-%d') >= c + INTERVAL 7 DAY),
req AS (SELECT DISTINCT k.id, k.cutoff, r.request_id, r.requested_at AS made, coalesce(r.action, 'not provided') AS action
        FROM timed_requests r JOIN kept k ON k.id = r.user_id WHERE r.requested_at < k.cutoff AND r.received_at < k.cutoff),
feats AS (
  SELECT id, feature, value FROM uf
  UNION ALL SELECT id, 'requests', count(*) FROM req GROUP BY id
  UNION ALL SELECT id, 'active_days', count(DISTINCT CAST(made AS DATE)) FROM req GROUP BY id
  UNION ALL SELECT id, 'hours_since_last', (epoch(any_value(cutoff)) - epoch(max(made))) / 3600 FROM req GROUP BY id
  UNION ALL SELECT id, 'action_' || lower(translate(action, ' /()-', '__')), count(*) FROM req GROUP BY ALL)
SELECT kept.id, kept.label, feats.feature, CAST(feats.value AS DOUBLE) AS value FROM feats JOIN kept ON kept.id = feats.id
