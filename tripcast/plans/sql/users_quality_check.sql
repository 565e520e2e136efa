WITH codes AS (SELECT country_destination AS code FROM countries),
tr AS (
  SELECT
    count(*) FILTER (WHERE date_account_created IS NULL) AS missing_created,
    count(*) FILTER (WHERE age IS NULL) AS missing_age,
    count(*) FILTER (WHERE age IS NOT NULL AND NOT (age > 15 AND age < 90)) AS implausible_age,
    count(*) FILTER (WHERE CAST(strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') AS DATE)
                           > CAST(date_account_created AS DATE)) AS active_after_created,
    count(*) FILTER (WHERE CAST(date_first_booking AS DATE) < CAST(date_account_created AS DATE)) AS booking_before_created,
    count(*) FILTER (WHERE first_affiliate_tracked IS NULL) AS missing_tracked,
    count(*) FILTER (WHERE id IN (SELECT id FROM test_users)) AS shared_id,
    count(*) FILTER (WHERE country_destination IS NULL OR NOT (country_destination IN ('NDF', 'other')
                           OR country_destination IN (SELECT code FROM codes))) AS bad_label
  FROM train_users),
te AS (
  SELECT
    count(*) FILTER (WHERE date_account_created IS NULL) AS missing_created,
    count(*) FILTER (WHERE age IS NULL) AS missing_age,
    count(*) FILTER (WHERE age IS NOT NULL AND NOT (age > 15 AND age < 90)) AS implausible_age,
    count(*) FILTER (WHERE CAST(strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') AS DATE)
                           > CAST(date_account_created AS DATE)) AS active_after_created,
    count(*) FILTER (WHERE CAST(date_first_booking AS DATE) < CAST(date_account_created AS DATE)) AS booking_before_created,
    count(*) FILTER (WHERE first_affiliate_tracked IS NULL) AS missing_tracked,
    count(*) FILTER (WHERE id IN (SELECT id FROM train_users)) AS shared_id,
    CAST(0 AS BIGINT) AS bad_label
  FROM test_users)
SELECT 'train_users' AS "table", rule, CAST(rows AS BIGINT) AS rows FROM (UNPIVOT tr ON COLUMNS(*) INTO NAME rule VALUE rows)
UNION ALL
SELECT 'test_users', rule, CAST(rows AS BIGINT) FROM (UNPIVOT te ON COLUMNS(*) INTO NAME rule VALUE rows)
