-- Postings that occur more than once, with their number of copies.
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, COUNT(*) AS copies
FROM postings GROUP BY ALL HAVING COUNT(*) >= 2
