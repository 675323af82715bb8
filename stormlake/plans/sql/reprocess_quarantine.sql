, settled AS (
    SELECT file_id AS settled_file, min(lower(region)) AS settled FROM parsed WHERE is_valid
    GROUP BY file_id HAVING count(DISTINCT lower(region)) = 1
),
respelled AS (
    SELECT * EXCLUDE (parsed_date), CASE
        WHEN regexp_full_match("data", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime("data", '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match("data", '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime("data", '%d/%m/%Y') AS DATE)
        END AS parsed_date
    FROM parsed WHERE NOT is_valid OR is_valid IS NULL
),
recovered AS (
    SELECT * REPLACE (strftime(parsed_date, '%Y-%m-%d') AS "data", coalesce(nullif(region, ''), settled) AS region)
    FROM respelled LEFT JOIN settled ON file_id = settled_file
)
SELECT indice, "data", hora, precipitacao_total_mm, pressao_estacao_mb, pressao_max_mb, pressao_min_mb, radiacao_global_kj_m2,
    temp_ar_bulbo_seco_c, temp_ponto_orvalho_c, temp_max_c, temp_min_c, orvalho_max_c, orvalho_min_c, umidade_rel_pct,
    umidade_rel_max_pct, umidade_rel_min_pct, vento_direcao_gr, vento_rajada_max_ms, vento_velocidade_ms, state, station,
    station_code, latitude, longitude, height, source_file, parsed_date, region
FROM recovered WHERE parsed_date IS NOT NULL AND region IS NOT NULL
