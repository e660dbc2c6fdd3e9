-- Days of 2017-12-01..2018-07-31 on which no account version is valid.
WITH days AS (
    SELECT CAST(d AS DATE) AS on_date FROM range(DATE '2017-12-01', DATE '2018-08-01', INTERVAL 1 DAY) AS t(d)
)
SELECT on_date FROM days
WHERE NOT EXISTS (
    SELECT 1 FROM accounts a WHERE days.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
)
