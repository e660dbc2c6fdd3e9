-- Accounts whose snapshot currency differs from the account dimension's.
WITH a AS (SELECT DISTINCT account_rk, currency_rk FROM accounts),
     b AS (SELECT DISTINCT on_date, account_rk, currency_rk, balance_out FROM balances)
SELECT DISTINCT a.account_rk, a.currency_rk AS account_currency_rk, b.currency_rk AS snapshot_currency_rk
FROM a JOIN b ON a.account_rk = b.account_rk
WHERE a.currency_rk IS DISTINCT FROM b.currency_rk
