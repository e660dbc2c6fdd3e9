-- Snapshot balances valued in roubles at the rate in force on their own date.
WITH b AS (
    SELECT DISTINCT on_date, account_rk, currency_rk, balance_out FROM balances
), r AS (
    SELECT DISTINCT currency_rk, data_actual_date, data_actual_end_date, reduced_cource FROM exchange_rates
), rated AS (
    SELECT DISTINCT currency_rk FROM r
)
SELECT b.on_date, b.account_rk, b.currency_rk,
       CAST(b.balance_out AS DECIMAL(32,10)) AS balance_out,
       CAST(b.balance_out * COALESCE(r.reduced_cource, CAST(1 AS DECIMAL(12,8))) AS DECIMAL(32,10)) AS balance_out_rub
FROM b
LEFT JOIN r ON r.currency_rk = b.currency_rk AND b.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
WHERE r.currency_rk IS NOT NULL
   OR b.currency_rk IS NULL
   OR b.currency_rk NOT IN (SELECT currency_rk FROM rated)
