-- Runs of days in 2017-12-31..2018-06-30 without a rate version, per rated currency.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2017-12-31', DATE '2018-07-01', INTERVAL 1 DAY) AS t(d)),
     cur AS (SELECT DISTINCT currency_rk FROM exchange_rates),
     gaps AS (
        SELECT cur.currency_rk, days.day FROM cur CROSS JOIN days
        WHERE NOT EXISTS (SELECT 1 FROM exchange_rates r WHERE r.currency_rk = cur.currency_rk
                          AND days.day BETWEEN r.data_actual_date AND r.data_actual_end_date)),
     runs AS (SELECT currency_rk, day, day - CAST(ROW_NUMBER() OVER (PARTITION BY currency_rk ORDER BY day) AS INTEGER) AS grp FROM gaps)
SELECT currency_rk, MIN(day) AS gap_from, MAX(day) AS gap_to, CAST(COUNT(*) AS INTEGER) AS days FROM runs GROUP BY currency_rk, grp
