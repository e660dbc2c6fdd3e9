-- Audit rows kept after deleting the four message patterns.
SELECT * FROM run_log
WHERE message IS NULL OR NOT (contains(message, 'экспортир') OR contains(message, '18 строк')
                              OR starts_with(message, 'Загрузка данных') OR starts_with(message, 'Расчет'))
