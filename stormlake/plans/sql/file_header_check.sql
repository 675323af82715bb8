SELECT file_id, file_path,
    CASE WHEN header = ['indice', 'data', 'hora', 'precipitacao_total_mm', 'pressao_estacao_mb', 'pressao_max_mb', 'pressao_min_mb', 'radiacao_global_kj_m2', 'temp_ar_bulbo_seco_c', 'temp_ponto_orvalho_c', 'temp_max_c', 'temp_min_c', 'orvalho_max_c', 'orvalho_min_c', 'umidade_rel_pct', 'umidade_rel_max_pct', 'umidade_rel_min_pct', 'vento_direcao_gr', 'vento_rajada_max_ms', 'vento_velocidade_ms', 'state', 'station', 'station_code', 'latitude', 'longitude', 'height', 'region'] THEN 'canonical'
         WHEN list_filter(header, lambda name, i: list_position(header, name) = i)
              = ['indice', 'data', 'hora', 'precipitacao_total_mm', 'pressao_estacao_mb', 'pressao_max_mb', 'pressao_min_mb', 'radiacao_global_kj_m2', 'temp_ar_bulbo_seco_c', 'temp_ponto_orvalho_c', 'temp_max_c', 'temp_min_c', 'orvalho_max_c', 'orvalho_min_c', 'umidade_rel_pct', 'umidade_rel_max_pct', 'umidade_rel_min_pct', 'vento_direcao_gr', 'vento_rajada_max_ms', 'vento_velocidade_ms', 'state', 'station', 'station_code', 'latitude', 'longitude', 'height', 'region'] THEN 'repeated_column'
         ELSE 'mismatch' END AS header_status,
    CAST(len(header) AS INTEGER) AS n_fields
FROM feed_files
