-- The January 2018 Form 101 as it reads back from its CSV export.
WITH p AS (
    SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
    FROM postings WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30'
), legs AS (
    SELECT oper_date, credit_account_rk AS account_rk, credit_amount AS c, CAST(NULL AS DECIMAL(19,2)) AS d FROM p
    UNION ALL
    SELECT oper_date, debet_account_rk, CAST(NULL AS DECIMAL(19,2)), debet_amount FROM p
), t AS (
    SELECT oper_date AS on_date, account_rk,
           CAST(COALESCE(SUM(c), 0) AS DECIMAL(22,2)) AS c, CAST(COALESCE(SUM(d), 0) AS DECIMAL(22,2)) AS d
    FROM legs GROUP BY 1, 2
), cur AS (
    SELECT account_rk, MAX(currency_rk) AS currency_rk FROM (SELECT DISTINCT account_rk, currency_rk FROM balances) GROUP BY 1
), r AS (
    SELECT DISTINCT currency_rk, data_actual_date, data_actual_end_date, reduced_cource FROM exchange_rates
), rated AS (
    SELECT DISTINCT currency_rk FROM r
), tv AS (
    SELECT t.on_date, t.account_rk,
           CAST(t.c AS DECIMAL(32,10)) AS credit_amount,
           CAST(t.c * COALESCE(r.reduced_cource, CAST(1 AS DECIMAL(12,8))) AS DECIMAL(32,10)) AS credit_amount_rub,
           CAST(t.d AS DECIMAL(32,10)) AS debet_amount,
           CAST(t.d * COALESCE(r.reduced_cource, CAST(1 AS DECIMAL(12,8))) AS DECIMAL(32,10)) AS debet_amount_rub
    FROM t
    LEFT JOIN cur ON cur.account_rk = t.account_rk
    LEFT JOIN r ON r.currency_rk = cur.currency_rk AND t.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
), b AS (
    SELECT DISTINCT on_date, account_rk, currency_rk, balance_out FROM balances
), opening AS (
    SELECT b.on_date, b.account_rk, b.currency_rk,
           CAST(b.balance_out AS DECIMAL(32,10)) AS balance_out,
           CAST(b.balance_out * COALESCE(r.reduced_cource, CAST(1 AS DECIMAL(12,8))) AS DECIMAL(32,10)) AS balance_out_rub
    FROM b
    LEFT JOIN r ON r.currency_rk = b.currency_rk AND b.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
    WHERE (r.currency_rk IS NOT NULL OR b.currency_rk IS NULL OR b.currency_rk NOT IN (SELECT currency_rk FROM rated))
      AND b.on_date = DATE '2017-12-31'
), acc AS (
    SELECT account_rk, MAX(currency_rk) AS currency_rk, MAX(char_type) AS char_type
    FROM (SELECT DISTINCT account_rk, currency_rk, char_type FROM accounts WHERE char_type IN ('А', 'П'))
    GROUP BY 1
), days AS (
    SELECT CAST(d AS DATE) AS on_date FROM range(DATE '2018-01-01', DATE '2018-07-01', INTERVAL 1 DAY) AS t(d)
), moves AS (
    SELECT acc.account_rk, acc.currency_rk, acc.char_type, days.on_date,
           CAST(COALESCE(tv.debet_amount - tv.credit_amount, 0) AS DECIMAL(32,10)) AS d,
           CAST(COALESCE(tv.debet_amount_rub - tv.credit_amount_rub, 0) AS DECIMAL(32,10)) AS d_rub
    FROM acc CROSS JOIN days
    LEFT JOIN tv ON tv.account_rk = acc.account_rk AND tv.on_date = days.on_date
), run AS (
    SELECT *, CAST(SUM(d) OVER w AS DECIMAL(32,10)) AS cd, CAST(SUM(d_rub) OVER w AS DECIMAL(32,10)) AS cd_rub
    FROM moves WINDOW w AS (PARTITION BY account_rk ORDER BY on_date)
), bm AS (
    SELECT on_date, account_rk, balance_out, balance_out_rub FROM opening
    UNION ALL
    SELECT on_date, account_rk, balance_out, balance_out_rub FROM (
        SELECT run.on_date, run.account_rk, run.currency_rk,
               CAST(COALESCE(o.balance_out, 0) + CASE WHEN run.char_type = 'А' THEN cd ELSE -cd END AS DECIMAL(32,10)) AS balance_out,
               CAST(COALESCE(o.balance_out_rub, 0) + CASE WHEN run.char_type = 'А' THEN cd_rub ELSE -cd_rub END AS DECIMAL(32,10)) AS balance_out_rub
        FROM run LEFT JOIN opening o ON o.account_rk = run.account_rk
        
    )
), months AS (
    SELECT CAST(m AS DATE) AS from_date, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS to_date
    FROM range(DATE '2018-01-01', DATE '2018-02-01', INTERVAL 1 MONTH) AS t(m)
), led AS (
    SELECT DISTINCT chapter, CAST(ledger_account AS VARCHAR) AS ledger_account FROM ledger_accounts
), accs AS (
    SELECT DISTINCT account_rk, account_number, char_type, currency_code FROM accounts
), mem AS (
    SELECT led.chapter, led.ledger_account, accs.char_type AS characteristic, accs.account_rk, accs.currency_code
    FROM led JOIN accs ON substr(accs.account_number, 1, 5) = led.ledger_account
), tu AS (
    SELECT account_rk, CAST(date_trunc('month', on_date) AS DATE) AS from_date,
           SUM(debet_amount) AS td, SUM(debet_amount_rub) AS td_rub,
           SUM(credit_amount) AS tc, SUM(credit_amount_rub) AS tc_rub
    FROM tv GROUP BY 1, 2
), f AS (
    SELECT months.from_date, months.to_date, mem.*,
           bi.balance_out AS bi, bi.balance_out_rub AS bi_rub, bo.balance_out AS bo, bo.balance_out_rub AS bo_rub,
           tu.td, tu.td_rub, tu.tc, tu.tc_rub,
           COALESCE(mem.currency_code IN ('643', '810'), FALSE) AS is_rub,
           COALESCE(mem.currency_code NOT IN ('643', '810'), FALSE) AS is_val
    FROM mem CROSS JOIN months
    LEFT JOIN bm bi ON bi.account_rk = mem.account_rk AND bi.on_date = months.from_date - 1
    LEFT JOIN bm bo ON bo.account_rk = mem.account_rk AND bo.on_date = months.to_date
    LEFT JOIN tu ON tu.account_rk = mem.account_rk AND tu.from_date = months.from_date
), g AS (
    SELECT from_date, to_date, chapter, ledger_account, characteristic,
           SUM(CASE WHEN is_rub THEN bi_rub ELSE 0 END) AS balance_in_rub,
           SUM(CASE WHEN is_val THEN bi ELSE 0 END) AS balance_in_val,
           SUM(COALESCE(bi_rub, 0)) AS balance_in_total,
           SUM(CASE WHEN is_rub THEN COALESCE(td_rub, 0) ELSE 0 END) AS turn_deb_rub,
           SUM(CASE WHEN is_val THEN COALESCE(td, 0) ELSE 0 END) AS turn_deb_val,
           SUM(COALESCE(td_rub, 0)) AS turn_deb_total,
           SUM(CASE WHEN is_rub THEN COALESCE(tc_rub, 0) ELSE 0 END) AS turn_cre_rub,
           SUM(CASE WHEN is_val THEN COALESCE(tc, 0) ELSE 0 END) AS turn_cre_val,
           SUM(COALESCE(tc_rub, 0)) AS turn_cre_total,
           SUM(CASE WHEN is_rub THEN bo_rub ELSE 0 END) AS balance_out_rub,
           SUM(CASE WHEN is_val THEN bo ELSE 0 END) AS balance_out_val,
           SUM(COALESCE(bo_rub, 0)) AS balance_out_total
    FROM f GROUP BY 1, 2, 3, 4, 5
    UNION ALL
    SELECT months.from_date, months.to_date, led.chapter, led.ledger_account, NULL, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0
    FROM led CROSS JOIN months
    WHERE NOT EXISTS (SELECT 1 FROM mem WHERE mem.chapter = led.chapter AND mem.ledger_account = led.ledger_account)
)
SELECT from_date, to_date, chapter, ledger_account, characteristic,
       CAST(balance_in_rub AS DECIMAL(32,10)) AS balance_in_rub, CAST(NULL AS DECIMAL(32,10)) AS r_balance_in_rub,
       CAST(balance_in_val AS DECIMAL(32,10)) AS balance_in_val, CAST(NULL AS DECIMAL(32,10)) AS r_balance_in_val,
       CAST(balance_in_total AS DECIMAL(32,10)) AS balance_in_total, CAST(NULL AS DECIMAL(32,10)) AS r_balance_in_total,
       CAST(turn_deb_rub AS DECIMAL(32,10)) AS turn_deb_rub, CAST(NULL AS DECIMAL(32,10)) AS r_turn_deb_rub,
       CAST(turn_deb_val AS DECIMAL(32,10)) AS turn_deb_val, CAST(NULL AS DECIMAL(32,10)) AS r_turn_deb_val,
       CAST(turn_deb_total AS DECIMAL(32,10)) AS turn_deb_total, CAST(NULL AS DECIMAL(32,10)) AS r_turn_deb_total,
       CAST(turn_cre_rub AS DECIMAL(32,10)) AS turn_cre_rub, CAST(NULL AS DECIMAL(32,10)) AS r_turn_cre_rub,
       CAST(turn_cre_val AS DECIMAL(32,10)) AS turn_cre_val, CAST(NULL AS DECIMAL(32,10)) AS r_turn_cre_val,
       CAST(turn_cre_total AS DECIMAL(32,10)) AS turn_cre_total, CAST(NULL AS DECIMAL(32,10)) AS r_turn_cre_total,
       CAST(balance_out_rub AS DECIMAL(32,10)) AS balance_out_rub, CAST(NULL AS DECIMAL(32,10)) AS r_balance_out_rub,
       CAST(balance_out_val AS DECIMAL(32,10)) AS balance_out_val, CAST(NULL AS DECIMAL(32,10)) AS r_balance_out_val,
       CAST(balance_out_total AS DECIMAL(32,10)) AS balance_out_total, CAST(NULL AS DECIMAL(32,10)) AS r_balance_out_total
FROM g
