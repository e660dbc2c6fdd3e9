-- Distinct counterparties per account over all postings.
WITH pairs AS (
    SELECT credit_account_rk AS account_rk, debet_account_rk AS other FROM postings
    UNION
    SELECT debet_account_rk, credit_account_rk FROM postings)
SELECT account_rk, COUNT(*) AS counterparties FROM pairs GROUP BY 1
