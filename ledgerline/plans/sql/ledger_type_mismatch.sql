-- Accounts typed differently from their ledger account's characteristic.
WITH acc AS (SELECT DISTINCT account_rk, account_number, char_type FROM accounts),
     led AS (SELECT DISTINCT ledger_account, characteristic FROM ledger_accounts WHERE characteristic IS NOT NULL)
SELECT acc.account_rk, acc.account_number, acc.char_type, led.ledger_account, led.characteristic
FROM acc JOIN led ON substr(acc.account_number, 1, 5) = CAST(led.ledger_account AS VARCHAR)
WHERE acc.char_type <> led.characteristic
