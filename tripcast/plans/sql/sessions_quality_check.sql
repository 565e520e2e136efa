WITH known AS (SELECT id FROM train_users UNION SELECT id FROM test_users),
c AS (
  SELECT
    count(*) FILTER (WHERE user_id IS NULL) AS null_user,
    count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM known)) AS orphan_user,
    count(*) FILTER (WHERE action IS NULL) AS null_action,
    count(*) FILTER (WHERE device_type IS NULL) AS null_device,
    count(*) FILTER (WHERE secs_elapsed IS NULL) AS null_secs,
    count(*) FILTER (WHERE length(action_detail) > 100) AS long_detail,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_sessions)) AS repeated
  FROM web_sessions),
n AS (SELECT count(*) AS n FROM web_sessions)
SELECT rule, CAST(rows AS BIGINT) AS rows, CASE WHEN n.n = 0 THEN 0.0 ELSE rows / n.n END AS share
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME rule VALUE rows), n
