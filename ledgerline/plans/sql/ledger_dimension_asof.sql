-- The chart of ledger accounts valid on 2018-05-01.
SELECT DISTINCT ledger_account, start_date, end_date, chapter, ledger1_account, ledger_account_name, characteristic
FROM ledger_accounts WHERE DATE '2018-05-01' BETWEEN start_date AND end_date
