WITH m AS (
  SELECT strftime(coalesce(strptime(date_account_created, '%Y-%m-%d'),
                           strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S')), '%Y-%m') AS month,
         country_destination FROM train_users)
SELECT month, count(*) AS accounts, CAST(count(*) FILTER (WHERE country_destination <> 'NDF') AS BIGINT) AS booked,
       count(*) FILTER (WHERE country_destination <> 'NDF') / count(*) AS rate
FROM m GROUP BY month
