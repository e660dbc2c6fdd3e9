-- Accounts open on 2018-06-30 without a posting in April..June 2018.
WITH open_acc AS (SELECT DISTINCT account_rk FROM accounts WHERE DATE '2018-06-30' BETWEEN data_actual_date AND data_actual_end_date),
     legs AS (SELECT oper_date, credit_account_rk AS account_rk FROM postings UNION ALL SELECT oper_date, debet_account_rk FROM postings)
SELECT o.account_rk, (SELECT MAX(oper_date) FROM legs l WHERE l.account_rk = o.account_rk AND l.oper_date < DATE '2018-04-01') AS last_oper_date
FROM open_acc o
WHERE NOT EXISTS (SELECT 1 FROM legs l WHERE l.account_rk = o.account_rk AND l.oper_date BETWEEN DATE '2018-04-01' AND DATE '2018-06-30')
