-- Accounts with several distinct version rows: conflicts and overlaps.
WITH v AS (SELECT DISTINCT data_actual_date, data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code FROM accounts),
     n AS (SELECT row_number() OVER () AS id, * FROM v)
SELECT account_rk, COUNT(*) AS versions,
       COUNT(DISTINCT (currency_rk, char_type)) > 1 AS conflicting,
       bool_or(EXISTS (SELECT 1 FROM n o WHERE o.account_rk = n.account_rk AND o.id <> n.id
                       AND o.data_actual_date <= n.data_actual_end_date AND n.data_actual_date <= o.data_actual_end_date)) AS overlapping
FROM n GROUP BY account_rk HAVING COUNT(*) >= 2
