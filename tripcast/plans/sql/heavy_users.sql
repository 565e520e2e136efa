WITH p AS (SELECT user_id, count(*) AS rows FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_id) AS INTEGER) AS rank, user_id, rows FROM p),
n AS (SELECT count(*) AS n FROM web_sessions)
SELECT rank, user_id, rows, rows / n.n AS share,
       (EXISTS (SELECT 1 FROM train_users t WHERE t.id = r.user_id)
        OR EXISTS (SELECT 1 FROM test_users t WHERE t.id = r.user_id)) AS in_users
FROM r, n WHERE rank <= 10
