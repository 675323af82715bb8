SELECT f.file_id, f.file_path,
    CAST(count(p.file_id) AS BIGINT) AS input_rows,
    CAST(count(p.file_id) FILTER (WHERE p.is_valid) AS BIGINT) AS valid_rows,
    CAST(count(p.file_id) FILTER (WHERE NOT p.is_valid) AS BIGINT) AS invalid_rows
FROM feed_files AS f LEFT JOIN parsed AS p ON p.file_id = f.file_id
GROUP BY f.file_id, f.file_path
