-- Daily rates per rated currency over 2017-12-31..2018-06-30 with the last rate carried.
WITH days AS (SELECT CAST(d AS DATE) AS on_date FROM range(DATE '2017-12-31', DATE '2018-07-01', INTERVAL 1 DAY) AS t(d)),
     v AS (SELECT DISTINCT currency_rk, data_actual_date, data_actual_end_date, reduced_cource FROM exchange_rates),
     cur AS (SELECT DISTINCT currency_rk FROM v),
     s AS (
        SELECT days.on_date, cur.currency_rk, v.reduced_cource AS rate
        FROM cur CROSS JOIN days
        LEFT JOIN v ON v.currency_rk = cur.currency_rk AND days.on_date BETWEEN v.data_actual_date AND v.data_actual_end_date)
SELECT on_date, currency_rk, rate,
       last_value(rate IGNORE NULLS) OVER (PARTITION BY currency_rk ORDER BY on_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried
FROM s
