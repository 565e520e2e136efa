WITH stacked AS (
  SELECT id, TRUE AS from_train, country_destination FROM train_users
  UNION ALL
  SELECT id, FALSE AS from_train, CAST(NULL AS VARCHAR) AS country_destination FROM test_users)
SELECT id, from_train, country_destination FROM stacked s
WHERE EXISTS (SELECT 1 FROM train_users r WHERE r.id = s.id)
