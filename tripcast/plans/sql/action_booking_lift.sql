WITH t AS (SELECT id, CASE WHEN country_destination <> 'NDF' THEN 1 ELSE 0 END AS booked FROM train_users),
o AS (SELECT avg(booked) AS share FROM t),
p AS (SELECT DISTINCT user_id, action FROM web_sessions WHERE user_id IS NOT NULL AND action IS NOT NULL),
a AS (SELECT p.action, count(*) AS users, CAST(sum(t.booked) AS BIGINT) AS booked
      FROM p JOIN t ON t.id = p.user_id GROUP BY p.action)
SELECT action, users, booked, booked / users AS booked_share,
       CASE WHEN o.share > 0 THEN (booked / users) / o.share END AS lift
FROM a, o
