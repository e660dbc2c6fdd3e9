-- Date text of every delivered posting line and the date it names.
WITH l AS (
    SELECT file_name, line_no, split_part(line, ';', 1) AS t
    FROM extract_lines
    WHERE regexp_extract(regexp_extract(file_name, '[^/]*$'), '^[^.]*') = 'ft_posting_f' AND line_no > 1
), iso AS (
    SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN t
                   WHEN regexp_full_match(t, '\d{2}\.\d{2}\.\d{4}') OR regexp_full_match(t, '\d{2}-\d{2}-\d{4}')
                   THEN substr(t, 7, 4) || '-' || substr(t, 4, 2) || '-' || substr(t, 1, 2) END AS i
    FROM l
)
SELECT file_name, line_no, t AS date_text,
       CASE WHEN strftime(CAST(try_strptime(i, '%Y-%m-%d') AS DATE), '%Y-%m-%d') = i THEN CAST(try_strptime(i, '%Y-%m-%d') AS DATE) END AS oper_date
FROM iso
