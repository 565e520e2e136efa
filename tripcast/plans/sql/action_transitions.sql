WITH log AS (
  SELECT DISTINCT request_id, user_id, requested_at AS made, coalesce(action, 'not provided') AS action FROM timed_requests
  WHERE user_id IS NOT NULL AND requested_at IS NOT NULL),
nexts AS (SELECT action, made, lead(action) OVER w AS next_action, lead(made) OVER w AS next_at
          FROM log WINDOW w AS (PARTITION BY user_id ORDER BY made, request_id)),
pairs AS (SELECT action, CASE WHEN next_at <= made + INTERVAL 30 MINUTE THEN next_action END AS next_action,
                 CASE WHEN next_at <= made + INTERVAL 30 MINUTE THEN epoch(next_at) - epoch(made) END AS secs FROM nexts)
SELECT action, next_action, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY action) AS share, avg(secs) AS avg_secs
FROM pairs GROUP BY action, next_action
