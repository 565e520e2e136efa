SELECT id,
       coalesce(strptime(date_account_created, '%Y-%m-%d'),
                strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S')) AS date_account_created,
       strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') AS timestamp_first_active,
       gender,
       CASE WHEN age > 15 AND age < 90 AND NOT isnan(age) THEN age ELSE -1.0 END AS age,
       signup_method, signup_flow, language, affiliate_channel, affiliate_provider,
       coalesce(first_affiliate_tracked, '-1') AS first_affiliate_tracked,
       signup_app, first_device_type, first_browser, country_destination
FROM (SELECT * FROM train_users UNION ALL BY NAME SELECT * FROM test_users)
