-- Account versions valid on 2018-03-31.
SELECT DISTINCT data_actual_date, data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code
FROM accounts WHERE DATE '2018-03-31' BETWEEN data_actual_date AND data_actual_end_date
