-- Per target table: runs, total and longest elapsed seconds, backward clocks, last start.
WITH r AS (SELECT DISTINCT * FROM run_log),
     e AS (SELECT *, CAST(CAST(epoch_us(end_time) - epoch_us(start_time) AS DECIMAL(20,0)) / 1000000 AS DECIMAL(20,6)) AS s FROM r)
SELECT table_name, COUNT(*) AS runs, CAST(SUM(s) AS DECIMAL(20,6)) AS total_seconds, CAST(MAX(s) AS DECIMAL(20,6)) AS max_seconds,
       COUNT(CASE WHEN end_time < start_time THEN 1 END) AS backwards, MAX(start_time) AS last_start
FROM e GROUP BY 1
