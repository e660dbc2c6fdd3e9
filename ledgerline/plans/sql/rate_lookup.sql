-- Rate of each snapshot account's currency on every day of 2018-01-01..2018-06-30.
WITH cur AS (
    SELECT account_rk, MAX(currency_rk) AS currency_rk FROM (SELECT DISTINCT account_rk, currency_rk FROM balances) GROUP BY 1
), days AS (
    SELECT CAST(d AS DATE) AS on_date FROM range(DATE '2018-01-01', DATE '2018-07-01', INTERVAL 1 DAY) AS t(d)
), r AS (
    SELECT DISTINCT currency_rk, data_actual_date, data_actual_end_date, reduced_cource FROM exchange_rates
)
SELECT days.on_date, cur.account_rk, cur.currency_rk,
       CAST(COALESCE(r.reduced_cource, 1) AS DECIMAL(12,8)) AS rate
FROM cur CROSS JOIN days
LEFT JOIN r ON r.currency_rk = cur.currency_rk AND days.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
