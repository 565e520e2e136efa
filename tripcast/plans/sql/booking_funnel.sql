WITH log AS (
  SELECT DISTINCT request_id, user_id, requested_at AS made, action FROM timed_requests
  WHERE user_id IS NOT NULL AND requested_at IS NOT NULL),
s1 AS (SELECT user_id, min(made) AS made FROM log WHERE action = 'search' GROUP BY user_id),
s2 AS (SELECT l.user_id, min(l.made) AS made, any_value(s.made) AS prev FROM log l JOIN s1 s ON l.user_id = s.user_id AND l.made >= s.made
       WHERE action = 'view_listing' GROUP BY l.user_id),
s3 AS (SELECT l.user_id, min(l.made) AS made, any_value(s.made) AS prev FROM log l JOIN s2 s ON l.user_id = s.user_id AND l.made >= s.made
       WHERE action = 'payment_form' GROUP BY l.user_id),
s4 AS (SELECT l.user_id, min(l.made) AS made, any_value(s.made) AS prev FROM log l JOIN s3 s ON l.user_id = s.user_id AND l.made >= s.made
       WHERE action = 'booking_request' GROUP BY l.user_id),
s5 AS (SELECT l.user_id, min(l.made) AS made, any_value(s.made) AS prev FROM log l JOIN s4 s ON l.user_id = s.user_id AND l.made >= s.made
       WHERE action = 'booking_confirm' GROUP BY l.user_id),
steps AS (
  SELECT 1 AS step, 'search' AS action, count(*) AS accounts, CAST(NULL AS DOUBLE) AS avg_secs FROM s1
  UNION ALL SELECT 2, 'view_listing', count(*), avg(epoch(made) - epoch(prev)) FROM s2
  UNION ALL SELECT 3, 'payment_form', count(*), avg(epoch(made) - epoch(prev)) FROM s3
  UNION ALL SELECT 4, 'booking_request', count(*), avg(epoch(made) - epoch(prev)) FROM s4
  UNION ALL SELECT 5, 'booking_confirm', count(*), avg(epoch(made) - epoch(prev)) FROM s5)
SELECT step, action, accounts, accounts / nullif((SELECT count(*) FROM s1), 0) AS share, avg_secs FROM steps
