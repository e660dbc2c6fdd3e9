-- Currencies with two distinct rate versions in force on one day.
WITH v AS (SELECT DISTINCT * FROM exchange_rates WHERE data_actual_end_date IS NOT NULL AND data_actual_date <= data_actual_end_date),
     n AS (SELECT row_number() OVER () AS id, * FROM v),
     pairs AS (
        SELECT a.currency_rk, greatest(a.data_actual_date, b.data_actual_date) AS first_shared
        FROM n a JOIN n b ON a.currency_rk = b.currency_rk AND a.id < b.id
         AND a.data_actual_date <= b.data_actual_end_date AND b.data_actual_date <= a.data_actual_end_date)
SELECT currency_rk, COUNT(*) AS pairs, MIN(first_shared) AS first_day FROM pairs GROUP BY 1
