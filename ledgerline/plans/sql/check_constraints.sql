-- Violations of the detail layer's NOT NULL, length and key constraints.
SELECT 'postings' AS table_name, 'not_null:oper_date' AS constraint_name, COUNT(*) FILTER (WHERE oper_date IS NULL) AS violations FROM postings
UNION ALL
SELECT 'postings' AS table_name, 'not_null:credit_account_rk' AS constraint_name, COUNT(*) FILTER (WHERE credit_account_rk IS NULL) AS violations FROM postings
UNION ALL
SELECT 'postings' AS table_name, 'not_null:debet_account_rk' AS constraint_name, COUNT(*) FILTER (WHERE debet_account_rk IS NULL) AS violations FROM postings
UNION ALL
SELECT 'accounts' AS table_name, 'not_null:data_actual_date' AS constraint_name, COUNT(*) FILTER (WHERE data_actual_date IS NULL) AS violations FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'not_null:data_actual_end_date' AS constraint_name, COUNT(*) FILTER (WHERE data_actual_end_date IS NULL) AS violations FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'not_null:account_rk' AS constraint_name, COUNT(*) FILTER (WHERE account_rk IS NULL) AS violations FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'not_null:account_number' AS constraint_name, COUNT(*) FILTER (WHERE account_number IS NULL) AS violations FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'not_null:char_type' AS constraint_name, COUNT(*) FILTER (WHERE char_type IS NULL) AS violations FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'not_null:currency_rk' AS constraint_name, COUNT(*) FILTER (WHERE currency_rk IS NULL) AS violations FROM accounts
UNION ALL
SELECT 'accounts' AS table_name, 'not_null:currency_code' AS constraint_name, COUNT(*) FILTER (WHERE currency_code IS NULL) AS violations FROM accounts
UNION ALL
SELECT 'accounts', 'max_length:account_number', COUNT(*) FILTER (WHERE length(account_number) > 20) FROM accounts
UNION ALL
SELECT 'accounts', 'max_length:char_type', COUNT(*) FILTER (WHERE length(char_type) > 1) FROM accounts
UNION ALL
SELECT 'accounts', 'max_length:currency_code', COUNT(*) FILTER (WHERE length(currency_code) > 3) FROM accounts
UNION ALL
SELECT 'accounts', 'primary_key', COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) FROM (SELECT data_actual_date, account_rk, COUNT(*) AS n FROM (SELECT DISTINCT * FROM accounts) GROUP BY data_actual_date, account_rk)
UNION ALL
SELECT 'balances' AS table_name, 'not_null:on_date' AS constraint_name, COUNT(*) FILTER (WHERE on_date IS NULL) AS violations FROM balances
UNION ALL
SELECT 'balances' AS table_name, 'not_null:account_rk' AS constraint_name, COUNT(*) FILTER (WHERE account_rk IS NULL) AS violations FROM balances
UNION ALL
SELECT 'balances', 'primary_key', COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) FROM (SELECT on_date, account_rk, COUNT(*) AS n FROM (SELECT DISTINCT * FROM balances) GROUP BY on_date, account_rk)
UNION ALL
SELECT 'currencies' AS table_name, 'not_null:currency_rk' AS constraint_name, COUNT(*) FILTER (WHERE currency_rk IS NULL) AS violations FROM currencies
UNION ALL
SELECT 'currencies' AS table_name, 'not_null:data_actual_date' AS constraint_name, COUNT(*) FILTER (WHERE data_actual_date IS NULL) AS violations FROM currencies
UNION ALL
SELECT 'currencies', 'max_length:currency_code', COUNT(*) FILTER (WHERE length(currency_code) > 3) FROM currencies
UNION ALL
SELECT 'currencies', 'max_length:code_iso_char', COUNT(*) FILTER (WHERE length(code_iso_char) > 3) FROM currencies
UNION ALL
SELECT 'currencies', 'primary_key', COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) FROM (SELECT currency_rk, data_actual_date, COUNT(*) AS n FROM (SELECT DISTINCT * FROM currencies) GROUP BY currency_rk, data_actual_date)
UNION ALL
SELECT 'exchange_rates' AS table_name, 'not_null:data_actual_date' AS constraint_name, COUNT(*) FILTER (WHERE data_actual_date IS NULL) AS violations FROM exchange_rates
UNION ALL
SELECT 'exchange_rates' AS table_name, 'not_null:currency_rk' AS constraint_name, COUNT(*) FILTER (WHERE currency_rk IS NULL) AS violations FROM exchange_rates
UNION ALL
SELECT 'exchange_rates', 'max_length:code_iso_num', COUNT(*) FILTER (WHERE length(code_iso_num) > 3) FROM exchange_rates
UNION ALL
SELECT 'exchange_rates', 'primary_key', COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) FROM (SELECT data_actual_date, currency_rk, COUNT(*) AS n FROM (SELECT DISTINCT * FROM exchange_rates) GROUP BY data_actual_date, currency_rk)
UNION ALL
SELECT 'ledger_accounts' AS table_name, 'not_null:ledger_account' AS constraint_name, COUNT(*) FILTER (WHERE ledger_account IS NULL) AS violations FROM ledger_accounts
UNION ALL
SELECT 'ledger_accounts' AS table_name, 'not_null:start_date' AS constraint_name, COUNT(*) FILTER (WHERE start_date IS NULL) AS violations FROM ledger_accounts
UNION ALL
SELECT 'ledger_accounts', 'max_length:chapter', COUNT(*) FILTER (WHERE length(chapter) > 1) FROM ledger_accounts
UNION ALL
SELECT 'ledger_accounts', 'max_length:characteristic', COUNT(*) FILTER (WHERE length(characteristic) > 1) FROM ledger_accounts
UNION ALL
SELECT 'ledger_accounts', 'max_length:pair_account', COUNT(*) FILTER (WHERE length(pair_account) > 5) FROM ledger_accounts
UNION ALL
SELECT 'ledger_accounts', 'primary_key', COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) FROM (SELECT ledger_account, start_date, COUNT(*) AS n FROM (SELECT DISTINCT * FROM ledger_accounts) GROUP BY ledger_account, start_date)
