-- Distinct snapshot rows of accounts unknown to the account dimension.
SELECT DISTINCT on_date, account_rk, currency_rk, balance_out FROM balances
WHERE account_rk NOT IN (SELECT account_rk FROM accounts)
