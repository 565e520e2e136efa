WITH acc AS (
  SELECT * FROM train_users
  UNION ALL BY NAME
  SELECT * FROM test_users t WHERE NOT EXISTS (SELECT 1 FROM train_users r WHERE r.id = t.id)),
seen AS (SELECT DISTINCT user_id FROM web_sessions WHERE user_id IS NOT NULL),
acc2 AS (SELECT * FROM acc WHERE id IN (SELECT user_id FROM seen)),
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
  UNION ALL SELECT id, 'day_first_active' AS feature, CAST(day(a) AS DOUBLE) AS value FROM clean
  UNION ALL SELECT id, 'month_first_active' AS feature, CAST(month(a) AS DOUBLE) AS value FROM clean
  UNION ALL SELECT id, 'quarter_first_active' AS feature, CAST(quarter(a) AS DOUBLE) AS value FROM clean
  UNION ALL SELECT id, 'year_first_active' AS feature, CAST(year(a) AS DOUBLE) AS value FROM clean
  UNION ALL SELECT id, 'days_first_activity_after_creation' AS feature, CAST(floor((epoch_us(a) - epoch_us(c)) / 86400000000) AS DOUBLE) AS value FROM clean),
uf AS (SELECT id, feature, value FROM (SELECT * FROM ind UNION ALL SELECT * FROM num) WHERE value IS NOT NULL AND value <> 0),
t AS (
  SELECT user_id, device_type, CAST(coalesce(sum(secs_elapsed), 0) AS DOUBLE) AS total_secs
  FROM web_sessions WHERE user_id IS NOT NULL AND device_type IS NOT NULL GROUP BY user_id, device_type),
r AS (SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY total_secs DESC) AS rk FROM t),
dev AS (
  SELECT user_id, CASE WHEN rk = 1 THEN 'prima_' ELSE 'secon_' END
                  || substring(lower(translate(coalesce(device_type, 'nan'), ' /()-', '__')), 1, 10) AS feature, 1.0 AS value
  FROM r WHERE rk <= 2
  UNION ALL
  SELECT user_id, CASE WHEN rk = 1 THEN 'primary_secs' ELSE 'secondary_secs' END, total_secs FROM r WHERE rk <= 2),
s AS (
  SELECT coalesce(user_id, 'not provided') AS user_id, coalesce(action, 'not provided') AS action,
         coalesce(action_type, 'not provided') AS action_type, coalesce(action_detail, 'not provided') AS action_detail
  FROM web_sessions),
cnt AS (
  SELECT user_id, 'action_' || lower(translate(coalesce(action, 'nan'), ' /()-', '__')) AS feature FROM s
  UNION ALL SELECT user_id, 'action_type_' || lower(translate(coalesce(action_type, 'nan'), ' /()-', '__')) FROM s
  UNION ALL SELECT user_id, 'action_detail_' || lower(translate(coalesce(action_detail, 'nan'), ' /()-', '__')) FROM s),
allf AS (
  SELECT user_id, feature, max(value) AS value FROM dev GROUP BY user_id, feature
  UNION ALL
  SELECT user_id, feature, CAST(count(*) AS DOUBLE) FROM cnt GROUP BY user_id, feature),
sf AS (SELECT user_id AS id, feature, value FROM allf WHERE value <> 0)
SELECT id, feature, value FROM uf WHERE id IN (SELECT id FROM acc2)
UNION ALL
SELECT id, feature, value FROM sf WHERE id IN (SELECT id FROM acc2)
