-- Monthly flows between debit and credit ledger accounts in the half year.
WITH p AS (SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM postings),
     v AS (SELECT DISTINCT data_actual_date, data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code FROM accounts),
     r AS (SELECT DISTINCT currency_rk, data_actual_date, data_actual_end_date, reduced_cource FROM exchange_rates),
     legs AS (
        SELECT p.*, 'debit' AS leg, debet_account_rk AS account_rk, debet_amount AS amount FROM p
        UNION ALL
        SELECT p.*, 'credit' AS leg, credit_account_rk AS account_rk, credit_amount AS amount FROM p),
     lv AS (
        SELECT legs.*, v.currency_rk, v.account_number
        FROM legs LEFT JOIN v ON v.account_rk = legs.account_rk AND legs.oper_date BETWEEN v.data_actual_date AND v.data_actual_end_date),
     val AS (
        SELECT lv.*,
               CAST(CASE WHEN lv.currency_rk IS NOT NULL THEN COALESCE(r.reduced_cource, 1) END AS DECIMAL(12,8)) AS rate
        FROM lv LEFT JOIN r ON r.currency_rk = lv.currency_rk AND lv.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date),
     valued AS (SELECT val.*, CAST(amount * rate AS DECIMAL(32,10)) AS amount_rub FROM val), d AS (
    SELECT * FROM valued WHERE leg = 'debit' AND oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30'
), c AS (
    SELECT * FROM valued WHERE leg = 'credit' AND oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30'
)
SELECT CAST(date_trunc('month', d.oper_date) AS DATE) AS month,
       substr(d.account_number, 1, 5) AS debit_ledger, substr(c.account_number, 1, 5) AS credit_ledger,
       COUNT(*) AS postings, CAST(SUM(d.amount_rub) AS DECIMAL(38,10)) AS debit_rub
FROM d JOIN c ON d.oper_date = c.oper_date AND d.credit_account_rk = c.credit_account_rk AND d.debet_account_rk = c.debet_account_rk
 AND d.credit_amount IS NOT DISTINCT FROM c.credit_amount AND d.debet_amount IS NOT DISTINCT FROM c.debet_amount
GROUP BY 1, 2, 3
