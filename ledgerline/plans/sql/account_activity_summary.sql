-- Per account: first and last posting date, distinct postings and active days.
WITH p AS (SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM postings),
     legs AS (
        SELECT oper_date, credit_account_rk AS account_rk, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM p
        UNION
        SELECT oper_date, debet_account_rk, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM p)
SELECT account_rk, MIN(oper_date) AS first_date, MAX(oper_date) AS last_date, COUNT(*) AS postings,
       CAST(COUNT(DISTINCT oper_date) AS INTEGER) AS active_days
FROM legs GROUP BY 1
