-- Account numbers failing the length, digit, ledger prefix or currency checks.
WITH acc AS (SELECT DISTINCT account_rk, account_number, currency_code FROM accounts),
     led AS (SELECT DISTINCT CAST(ledger_account AS VARCHAR) AS k FROM ledger_accounts),
     c AS (
        SELECT acc.*,
               length(account_number) <> 20 AS bad_length,
               NOT regexp_full_match(account_number, '[0-9]*') AS non_digit,
               substr(account_number, 1, 5) NOT IN (SELECT k FROM led) AS unknown_ledger,
               (CASE WHEN substr(account_number, 6, 3) IN ('643', '810') THEN '643' ELSE substr(account_number, 6, 3) END)
                 IS DISTINCT FROM (CASE WHEN currency_code IN ('643', '810') THEN '643' ELSE currency_code END) AS currency_mismatch
        FROM acc)
SELECT * FROM c WHERE bad_length OR non_digit OR unknown_ledger OR currency_mismatch
