, copies AS (
    SELECT indice, "data", hora, precipitacao_total_mm, pressao_estacao_mb, pressao_max_mb, pressao_min_mb, radiacao_global_kj_m2,
    temp_ar_bulbo_seco_c, temp_ponto_orvalho_c, temp_max_c, temp_min_c, orvalho_max_c, orvalho_min_c, umidade_rel_pct,
    umidade_rel_max_pct, umidade_rel_min_pct, vento_direcao_gr, vento_rajada_max_ms, vento_velocidade_ms, state, station,
    station_code, latitude, longitude, height, source_file, parsed_date, region,
        count(*) AS copies
    FROM bronze_readings GROUP BY ALL
),
loads AS (
    SELECT source_file AS loaded_file, list_reduce(list(copies), lambda a, b : gcd(a, b)) AS loads FROM copies GROUP BY source_file
)
SELECT indice, "data", hora, precipitacao_total_mm, pressao_estacao_mb, pressao_max_mb, pressao_min_mb, radiacao_global_kj_m2,
    temp_ar_bulbo_seco_c, temp_ponto_orvalho_c, temp_max_c, temp_min_c, orvalho_max_c, orvalho_min_c, umidade_rel_pct,
    umidade_rel_max_pct, umidade_rel_min_pct, vento_direcao_gr, vento_rajada_max_ms, vento_velocidade_ms, state, station,
    station_code, latitude, longitude, height, source_file, parsed_date, region
FROM (SELECT *, unnest(range(copies // loads)) FROM copies JOIN loads ON source_file = loaded_file)
