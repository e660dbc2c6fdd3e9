-- Per day of the half year: runs of the turnover and balance marts in the audit log, and their state.
WITH runs AS (
    SELECT DISTINCT * FROM run_log WHERE table_name IN ('dm_account_turnover_f', 'dm_account_balance_f')
), dated AS (
    SELECT table_name, end_time, TRY_CAST(regexp_extract(message, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS on_date FROM runs
), done AS (
    SELECT on_date,
           COUNT(*) FILTER (table_name = 'dm_account_turnover_f') AS turnover_runs,
           MAX(end_time) FILTER (table_name = 'dm_account_turnover_f') AS turnover_end,
           COUNT(*) FILTER (table_name = 'dm_account_balance_f') AS balance_runs,
           MAX(end_time) FILTER (table_name = 'dm_account_balance_f') AS balance_end
    FROM dated GROUP BY 1
), days AS (
    SELECT CAST(d AS DATE) AS on_date FROM range(DATE '2018-01-01', DATE '2018-07-01', INTERVAL 1 DAY) AS t(d)
)
SELECT d.on_date, COALESCE(t.turnover_runs, 0) AS turnover_runs, t.turnover_end,
       CASE WHEN t.turnover_end IS NULL THEN 'missing' ELSE 'current' END AS turnover_state,
       COALESCE(t.balance_runs, 0) AS balance_runs, t.balance_end,
       CASE WHEN t.balance_end IS NULL THEN 'missing'
            WHEN t.turnover_end IS NULL OR t.turnover_end > t.balance_end THEN 'stale'
            WHEN d.on_date > DATE '2018-01-01' AND (b.balance_end IS NULL OR b.balance_end > t.balance_end) THEN 'stale'
            ELSE 'current' END AS balance_state
FROM days d LEFT JOIN done t ON t.on_date = d.on_date LEFT JOIN done b ON b.on_date = d.on_date - 1
