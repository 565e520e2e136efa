WITH accounts AS (
    SELECT id, coalesce(CAST(date_account_created AS DATE), CAST(strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') AS DATE)) AS created
    FROM (SELECT id, date_account_created, timestamp_first_active FROM train_users
          UNION ALL SELECT id, date_account_created, timestamp_first_active FROM test_users WHERE id NOT IN (SELECT id FROM train_users))
), span AS (SELECT CAST(min(requested_at) AS DATE) AS first_day, CAST(max(requested_at) AS DATE) AS last_day FROM timed_requests),
cohorts AS (SELECT CAST(date_trunc('week', created) AS DATE) AS cohort, count(*) AS accounts FROM accounts GROUP BY 1),
weeks AS (
    SELECT cohort, accounts, CAST(n.week AS INTEGER) AS week
    FROM cohorts, span, (SELECT unnest(range(0, 1000)) AS week) n
    WHERE cohort >= first_day AND cohort + CAST(7 * n.week + 12 AS INTEGER) <= last_day
)
SELECT w.cohort, w.week, w.accounts, count(DISTINCT r.user_id) AS active, count(DISTINCT r.user_id) / w.accounts AS share
FROM weeks w
JOIN accounts a ON CAST(date_trunc('week', a.created) AS DATE) = w.cohort
LEFT JOIN timed_requests r ON r.user_id = a.id
    AND CAST(r.requested_at AS DATE) BETWEEN a.created + 7 * w.week AND a.created + 7 * w.week + 6
GROUP BY w.cohort, w.week, w.accounts
