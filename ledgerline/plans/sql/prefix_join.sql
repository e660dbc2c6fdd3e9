-- Every account with the ledger accounts its number starts with.
WITH acc AS (SELECT DISTINCT account_rk, account_number, char_type, currency_code FROM accounts),
     led AS (SELECT DISTINCT chapter, ledger_account FROM ledger_accounts)
SELECT acc.account_rk, acc.account_number, acc.char_type, acc.currency_code, led.ledger_account, led.chapter
FROM acc LEFT JOIN led ON substr(acc.account_number, 1, 5) = CAST(led.ledger_account AS VARCHAR)
