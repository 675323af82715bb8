SELECT a.*
FROM accepted AS a
WHERE NOT EXISTS (SELECT 1 FROM bronze_readings AS b WHERE b.source_file = a.source_file)
