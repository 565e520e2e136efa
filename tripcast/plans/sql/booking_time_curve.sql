WITH dated AS (
    SELECT signup_app, CAST(date_first_booking AS DATE) AS booked,
           coalesce(CAST(date_account_created AS DATE), CAST(strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') AS DATE)) AS created
    FROM train_users
), watched AS (
    SELECT signup_app, booked, CAST(coalesce(booked, finish) - created AS INTEGER) AS days
    FROM dated, (SELECT max(booked) AS finish FROM dated)
    WHERE created <= finish AND (booked IS NULL OR booked >= created)
), steps AS (
    SELECT e.signup_app, e.day, e.booked, count(*) AS at_risk
    FROM (SELECT signup_app, days AS day, count(*) AS booked FROM watched WHERE booked IS NOT NULL GROUP BY ALL) e
    JOIN watched w ON w.signup_app = e.signup_app AND w.days >= e.day
    GROUP BY ALL
)
SELECT s.signup_app, s.day, s.at_risk, s.booked, 1 - product(1 - e.booked / e.at_risk) AS booked_share
FROM steps s JOIN steps e ON e.signup_app = s.signup_app AND e.day <= s.day
GROUP BY ALL
