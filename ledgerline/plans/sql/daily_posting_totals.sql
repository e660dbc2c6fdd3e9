-- Per posting date: postings, legs without amount, rouble value of both sides.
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
     valued AS (SELECT val.*, CAST(amount * rate AS DECIMAL(32,10)) AS amount_rub FROM val)
SELECT oper_date, COUNT(CASE WHEN leg = 'debit' THEN 1 END) AS postings,
       COUNT(CASE WHEN amount IS NULL THEN 1 END) AS null_legs,
       CAST(SUM(CASE WHEN leg = 'debit' THEN amount_rub END) AS DECIMAL(38,10)) AS debit_rub,
       CAST(SUM(CASE WHEN leg = 'credit' THEN amount_rub END) AS DECIMAL(38,10)) AS credit_rub
FROM valued GROUP BY 1
