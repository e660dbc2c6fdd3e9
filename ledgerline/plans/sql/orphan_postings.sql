-- Distinct posting legs whose account is unknown to the account dimension.
WITH p AS (SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM postings)
SELECT p.*, 'credit' AS leg FROM p WHERE credit_account_rk NOT IN (SELECT account_rk FROM accounts)
UNION ALL
SELECT p.*, 'debit' AS leg FROM p WHERE debet_account_rk NOT IN (SELECT account_rk FROM accounts)
