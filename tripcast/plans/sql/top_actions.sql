WITH p AS (
  SELECT action, count(*) AS rows, count(DISTINCT user_id) AS users
  FROM web_sessions WHERE action IS NOT NULL GROUP BY action),
r AS (SELECT CAST(row_number() OVER (ORDER BY rows DESC, action) AS INTEGER) AS rank, action, rows, users FROM p)
SELECT rank, action, rows, users FROM r WHERE rank <= 20
