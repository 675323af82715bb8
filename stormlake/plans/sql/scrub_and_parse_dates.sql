SELECT file_id, indice, "data", region, parsed_date
FROM parsed
