WITH l AS (
  SELECT country_destination AS label,
         CAST(CAST(date_first_booking AS DATE) - CAST(date_account_created AS DATE) AS INTEGER) AS lead
  FROM train_users WHERE date_first_booking IS NOT NULL AND date_account_created IS NOT NULL)
SELECT label, count(*) AS accounts, min(lead) AS min_days, max(lead) AS max_days, avg(lead) AS avg_days,
       count(*) FILTER (WHERE lead < 0) AS negative
FROM l GROUP BY label
