SELECT count(*) AS input_rows,
    count(*) FILTER (WHERE is_valid) AS valid_rows,
    count(*) FILTER (WHERE NOT is_valid) AS invalid_rows
FROM parsed
