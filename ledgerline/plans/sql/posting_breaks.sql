-- June's postings that differ between the delivered files and the posting table.
WITH fields AS (
    SELECT string_split(line, ';') AS f FROM posting_lines WHERE line_no > 1
), files AS (
    SELECT DISTINCT CAST(try_strptime(f[1], '%d.%m.%Y') AS DATE) AS d, CAST(f[2] AS BIGINT) AS c, CAST(f[3] AS BIGINT) AS b,
           CAST(NULLIF(f[4], '') AS DECIMAL(19,2)) AS ca, CAST(NULLIF(f[5], '') AS DECIMAL(19,2)) AS ba
    FROM fields
), f0 AS (
    SELECT * FROM files WHERE d BETWEEN DATE '2018-06-01' AND DATE '2018-06-30'
), p0 AS (
    SELECT DISTINCT oper_date AS d, credit_account_rk AS c, debet_account_rk AS b, credit_amount AS ca, debet_amount AS ba
    FROM postings WHERE oper_date BETWEEN DATE '2018-06-01' AND DATE '2018-06-30'
), f1 AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY d, c, b ORDER BY ca NULLS FIRST, ba NULLS FIRST) AS n FROM (FROM f0 EXCEPT FROM p0)
), p1 AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY d, c, b ORDER BY ca NULLS FIRST, ba NULLS FIRST) AS n FROM (FROM p0 EXCEPT FROM f0)
), f2 AS (
    SELECT * EXCLUDE n, ROW_NUMBER() OVER (PARTITION BY c, b, ca, ba ORDER BY d) AS n FROM f1 ANTI JOIN p1 USING (d, c, b, n)
), p2 AS (
    SELECT * EXCLUDE n, ROW_NUMBER() OVER (PARTITION BY c, b, ca, ba ORDER BY d) AS n FROM p1 ANTI JOIN f1 USING (d, c, b, n)
), pairs AS (
    SELECT 'amount' AS kind, f1.c, f1.b, f1.d AS fd, f1.ca AS fca, f1.ba AS fba, p1.d AS pd, p1.ca AS pca, p1.ba AS pba
    FROM f1 JOIN p1 USING (d, c, b, n)
    UNION ALL
    SELECT CASE WHEN p2.d IS NULL THEN 'not_posted' WHEN f2.d IS NULL THEN 'not_in_files' ELSE 'date' END,
           COALESCE(f2.c, p2.c), COALESCE(f2.b, p2.b), f2.d, f2.ca, f2.ba, p2.d, p2.ca, p2.ba
    FROM f2 FULL JOIN p2 ON f2.c = p2.c AND f2.b = p2.b AND f2.n = p2.n
     AND COALESCE(f2.ca, -1e15) = COALESCE(p2.ca, -1e15) AND COALESCE(f2.ba, -1e15) = COALESCE(p2.ba, -1e15)
)
SELECT kind, c AS credit_account_rk, b AS debet_account_rk, fd AS file_date, fca AS file_credit_amount, fba AS file_debet_amount,
       pd AS posted_date, pca AS posted_credit_amount, pba AS posted_debet_amount
FROM pairs
