-- Shared layers of the pipeline restated in plain SQL (DuckDB dialect), as an
-- independent statement of what the Spark jobs compute.  The body of a WITH
-- clause: every query file in this folder is appended after it.
feed_lines AS (
    SELECT w.*, f.file_path AS source_file
    FROM weather_feed AS w LEFT JOIN feed_files AS f ON w.file_id = f.file_id
),
scrubbed AS (
    SELECT * REPLACE (
        trim(regexp_replace("data", '[\t\r\n]', '', 'g'), ' ') AS "data",
        trim(region, ' ') AS region)
    FROM feed_lines
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match("data", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime("data", '%Y-%m-%d') AS DATE) END AS parsed_date,
        (CASE WHEN regexp_full_match("data", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime("data", '%Y-%m-%d') AS DATE) END) IS NOT NULL
            AND region IS NOT NULL AND region <> '' AS is_valid
    FROM scrubbed
),
accepted AS (
    SELECT indice, "data", hora, precipitacao_total_mm, pressao_estacao_mb, pressao_max_mb,
        pressao_min_mb, radiacao_global_kj_m2, temp_ar_bulbo_seco_c, temp_ponto_orvalho_c,
        temp_max_c, temp_min_c, orvalho_max_c, orvalho_min_c, umidade_rel_pct,
        umidade_rel_max_pct, umidade_rel_min_pct, vento_direcao_gr, vento_rajada_max_ms,
        vento_velocidade_ms, state, station, station_code, latitude, longitude, height,
        source_file, parsed_date, region
    FROM parsed WHERE is_valid
),
bronze AS (
    SELECT indice, "data", hora, precipitacao_total_mm, pressao_estacao_mb, pressao_max_mb,
        pressao_min_mb, radiacao_global_kj_m2, temp_ar_bulbo_seco_c, temp_ponto_orvalho_c,
        temp_max_c, temp_min_c, orvalho_max_c, orvalho_min_c, umidade_rel_pct,
        umidade_rel_max_pct, umidade_rel_min_pct, vento_direcao_gr, vento_rajada_max_ms,
        vento_velocidade_ms, state, station, station_code, latitude, longitude, height,
        source_file, parsed_date, region
    FROM bronze_readings
    UNION ALL
    SELECT * FROM accepted
),
renamed AS (
    SELECT indice AS observation_id, parsed_date AS "date", hora AS "hour",
        precipitacao_total_mm AS rainfall_hourly, pressao_estacao_mb AS pressure,
        pressao_max_mb AS pressure_max, pressao_min_mb AS pressure_min,
        radiacao_global_kj_m2 AS solar_radiation, temp_ar_bulbo_seco_c AS temperature,
        temp_ponto_orvalho_c AS dew_point, temp_max_c AS temperature_max,
        temp_min_c AS temperature_min, orvalho_max_c AS dew_point_max,
        orvalho_min_c AS dew_point_min, umidade_rel_pct AS humidity,
        umidade_rel_max_pct AS humidity_max, umidade_rel_min_pct AS humidity_min,
        vento_direcao_gr AS wind_direction, vento_rajada_max_ms AS wind_gust,
        vento_velocidade_ms AS wind_speed, state, station AS station_name, station_code,
        latitude, longitude, height AS elevation_m, region, source_file
    FROM bronze
),
trimmed AS (
    SELECT trim(observation_id, ' ') AS observation_id, "date", trim("hour", ' ') AS "hour",
        trim(rainfall_hourly, ' ') AS rainfall_hourly, trim(pressure, ' ') AS pressure,
        trim(pressure_max, ' ') AS pressure_max, trim(pressure_min, ' ') AS pressure_min,
        trim(solar_radiation, ' ') AS solar_radiation, trim(temperature, ' ') AS temperature,
        trim(dew_point, ' ') AS dew_point, trim(temperature_max, ' ') AS temperature_max,
        trim(temperature_min, ' ') AS temperature_min, trim(dew_point_max, ' ') AS dew_point_max,
        trim(dew_point_min, ' ') AS dew_point_min, trim(humidity, ' ') AS humidity,
        trim(humidity_max, ' ') AS humidity_max, trim(humidity_min, ' ') AS humidity_min,
        trim(wind_direction, ' ') AS wind_direction, trim(wind_gust, ' ') AS wind_gust,
        trim(wind_speed, ' ') AS wind_speed, lower(trim(state, ' ')) AS state,
        lower(trim(station_name, ' ')) AS station_name, trim(station_code, ' ') AS station_code,
        trim(latitude, ' ') AS latitude, trim(longitude, ' ') AS longitude,
        trim(elevation_m, ' ') AS elevation_m, lower(trim(region, ' ')) AS region,
        trim(source_file, ' ') AS source_file
    FROM renamed
),
typed AS (
    SELECT observation_id, "date", "hour",
        TRY_CAST(rainfall_hourly AS DOUBLE) AS rainfall_hourly,
        TRY_CAST(pressure AS DOUBLE) AS pressure,
        TRY_CAST(pressure_max AS DOUBLE) AS pressure_max,
        TRY_CAST(pressure_min AS DOUBLE) AS pressure_min,
        TRY_CAST(solar_radiation AS DOUBLE) AS solar_radiation,
        TRY_CAST(temperature AS DOUBLE) AS temperature,
        TRY_CAST(dew_point AS DOUBLE) AS dew_point,
        TRY_CAST(temperature_max AS DOUBLE) AS temperature_max,
        TRY_CAST(temperature_min AS DOUBLE) AS temperature_min,
        TRY_CAST(dew_point_max AS DOUBLE) AS dew_point_max,
        TRY_CAST(dew_point_min AS DOUBLE) AS dew_point_min,
        TRY_CAST(humidity AS DOUBLE) AS humidity,
        TRY_CAST(humidity_max AS DOUBLE) AS humidity_max,
        TRY_CAST(humidity_min AS DOUBLE) AS humidity_min,
        TRY_CAST(wind_direction AS DOUBLE) AS wind_direction,
        TRY_CAST(wind_gust AS DOUBLE) AS wind_gust,
        TRY_CAST(wind_speed AS DOUBLE) AS wind_speed,
        state, station_name, station_code,
        TRY_CAST(latitude AS DOUBLE) AS latitude,
        TRY_CAST(longitude AS DOUBLE) AS longitude,
        TRY_CAST(elevation_m AS DOUBLE) AS elevation_m,
        region, source_file
    FROM trimmed
),
standardized AS (
    SELECT *,
        CASE WHEN temperature < 10 THEN 'cold' WHEN temperature < 25 THEN 'normal'
             ELSE 'hot' END AS temp_category,
        CASE WHEN humidity < 40 THEN 'dry' WHEN humidity < 70 THEN 'normal'
             ELSE 'humid' END AS humidity_category,
        CASE WHEN wind_speed < 3 THEN 'low' WHEN wind_speed < 8 THEN 'medium'
             ELSE 'high' END AS wind_level,
        CASE WHEN temperature > 40 THEN 'heatwave' WHEN humidity > 90 THEN 'storm_risk'
             WHEN wind_speed > 15 THEN 'windstorm' ELSE 'normal' END AS alert_type,
        CASE WHEN (CASE WHEN temperature > 40 THEN 'heatwave' WHEN humidity > 90 THEN 'storm_risk'
                        WHEN wind_speed > 15 THEN 'windstorm' ELSE 'normal' END) = 'normal'
                  THEN 'low'
             WHEN (CASE WHEN temperature > 40 THEN 'heatwave' WHEN humidity > 90 THEN 'storm_risk'
                        WHEN wind_speed > 15 THEN 'windstorm' ELSE 'normal' END) = 'windstorm'
                  THEN 'medium'
             ELSE 'high' END AS severity
    FROM typed
),
cleaned AS (
    SELECT DISTINCT * FROM standardized
    WHERE "date" IS NOT NULL AND "hour" IS NOT NULL AND station_code IS NOT NULL
      AND (rainfall_hourly IS NULL OR rainfall_hourly >= 0)
      AND (pressure IS NULL OR pressure >= 0)
      AND (solar_radiation IS NULL OR solar_radiation >= 0)
      AND (humidity IS NULL OR humidity >= 0)
      AND (wind_speed IS NULL OR wind_speed >= 0)
      AND temperature BETWEEN -20 AND 60
      AND humidity BETWEEN 0 AND 100
),
keyed AS (
    SELECT *,
        sha256(concat_ws('||', CAST("date" AS VARCHAR), "hour")) AS date_time_key,
        CASE WHEN station_code IS NOT NULL AND state IS NOT NULL AND region IS NOT NULL
                  AND latitude IS NOT NULL AND longitude IS NOT NULL
             THEN sha256(concat_ws('||', station_code, state, region,
                  CASE WHEN isnan(latitude) THEN 'NaN' WHEN latitude = 0 THEN '0.0'
                       ELSE CAST(latitude AS VARCHAR) END,
                  CASE WHEN isnan(longitude) THEN 'NaN' WHEN longitude = 0 THEN '0.0'
                       ELSE CAST(longitude AS VARCHAR) END)) END AS location_key,
        sha256(concat_ws('||', temp_category, humidity_category, wind_level)) AS condition_key,
        sha256(concat_ws('||', alert_type, severity)) AS alert_key
    FROM cleaned
),
facts AS (
    SELECT *, sha256(concat_ws('||', observation_id, date_time_key, location_key)) AS fact_key
    FROM keyed
),
dim_location AS (
    SELECT sha256(concat_ws('||', station_code, state, region,
               CASE WHEN isnan(latitude) THEN 'NaN' WHEN latitude = 0 THEN '0.0'
                    ELSE CAST(latitude AS VARCHAR) END,
               CASE WHEN isnan(longitude) THEN 'NaN' WHEN longitude = 0 THEN '0.0'
                    ELSE CAST(longitude AS VARCHAR) END)) AS location_key,
        station_code, region, state, latitude, longitude
    FROM (SELECT DISTINCT station_code, region, state, latitude + 0.0 AS latitude,
                 longitude + 0.0 AS longitude FROM cleaned)
),
dim_date_time AS (
    SELECT sha256(concat_ws('||', CAST("date" AS VARCHAR), "hour")) AS date_time_key,
        "date", "hour", CAST(day("date") AS INTEGER) AS "day",
        CAST(month("date") AS INTEGER) AS "month", CAST(year("date") AS INTEGER) AS "year",
        CASE WHEN month("date") IN (12, 1, 2) THEN 'Winter'
             WHEN month("date") IN (3, 4, 5) THEN 'Spring'
             WHEN month("date") IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season
    FROM (SELECT DISTINCT "date", "hour" FROM cleaned)
),
dim_weather_condition AS (
    SELECT sha256(concat_ws('||', temp_category, humidity_category, wind_level)) AS condition_key,
        temp_category, humidity_category, wind_level
    FROM (SELECT DISTINCT temp_category, humidity_category, wind_level FROM cleaned)
),
dim_alert AS (
    SELECT sha256(concat_ws('||', alert_type, severity)) AS alert_key, alert_type, severity
    FROM (SELECT DISTINCT alert_type, severity FROM cleaned)
),
fact_hourly_observation AS (
    SELECT fact_key, observation_id, date_time_key, location_key, condition_key, alert_key,
        source_file, rainfall_hourly, pressure, pressure_max, pressure_min, solar_radiation,
        temperature, temperature_max, temperature_min, dew_point, dew_point_max, dew_point_min,
        humidity, humidity_max, humidity_min, wind_direction, wind_speed, wind_gust
    FROM facts
),
star AS (
    SELECT f.*, l.station_code, l.region, l.state, l.latitude, l.longitude,
        d."date", d."hour", d."day", d."month", d."year", d.season,
        c.temp_category, c.humidity_category, c.wind_level, a.alert_type, a.severity
    FROM fact_hourly_observation AS f
    LEFT JOIN dim_location AS l ON f.location_key = l.location_key
    LEFT JOIN dim_date_time AS d ON f.date_time_key = d.date_time_key
    LEFT JOIN dim_weather_condition AS c ON f.condition_key = c.condition_key
    LEFT JOIN dim_alert AS a ON f.alert_key = a.alert_key
),
-- Star rows plus each summed measure as an exact integer count of 10^-12 units
-- (NULL when the double has no exact 12-place decimal form), and a flag for
-- values that force plain double arithmetic on their group.
wide AS (
    SELECT *,
        CASE WHEN abs(temperature) < 1e12 AND CAST(CAST(TRY_CAST(CAST(temperature AS VARCHAR)
                  AS DECIMAL(38,12)) AS VARCHAR) AS DOUBLE) = temperature
             THEN CAST(TRY_CAST(CAST(temperature AS VARCHAR) AS DECIMAL(38,12))
                  * 1000000000000 AS HUGEINT) END AS temp_units,
        CASE WHEN abs(rainfall_hourly) < 1e12 AND CAST(CAST(TRY_CAST(CAST(rainfall_hourly AS VARCHAR)
                  AS DECIMAL(38,12)) AS VARCHAR) AS DOUBLE) = rainfall_hourly
             THEN CAST(TRY_CAST(CAST(rainfall_hourly AS VARCHAR) AS DECIMAL(38,12))
                  * 1000000000000 AS HUGEINT) END AS rain_units,
        CASE WHEN abs(wind_speed) < 1e12 AND CAST(CAST(TRY_CAST(CAST(wind_speed AS VARCHAR)
                  AS DECIMAL(38,12)) AS VARCHAR) AS DOUBLE) = wind_speed
             THEN CAST(TRY_CAST(CAST(wind_speed AS VARCHAR) AS DECIMAL(38,12))
                  * 1000000000000 AS HUGEINT) END AS wind_units
    FROM star
),
hourly AS (
    SELECT date_time_key, region, state, "month", "year",
        count(temperature) FILTER (WHERE temp_units IS NULL) AS temp_bad,
        sum(temp_units) AS temp_s, count(temp_units) AS temp_n, avg(temperature) AS temp_avg,
        count(rainfall_hourly) FILTER (WHERE rain_units IS NULL) AS rain_bad,
        sum(rain_units) AS rain_s, sum(rainfall_hourly) AS rain_sum,
        count(wind_speed) FILTER (WHERE wind_units IS NULL) AS wind_bad,
        sum(wind_units) AS wind_s, count(wind_units) AS wind_n, avg(wind_speed) AS wind_avg,
        min(temperature_min) AS min_temp, max(temperature_max) AS max_temp,
        max(wind_gust) AS max_gust,
        first(wind_direction ORDER BY fact_key, wind_direction NULLS FIRST) AS first_direction
    FROM wide
    GROUP BY date_time_key, region, state, "month", "year"
),
hourly_rounded AS (
    SELECT *,
        CASE WHEN temp_bad > 0 THEN round(temp_avg, 2) WHEN temp_n = 0 THEN NULL
             ELSE CAST(sign(m_temp) * ((abs(m_temp) + 50000000000000) // 100000000000000)
                  AS DOUBLE) / 100 END AS avg_temp,
        CASE WHEN rain_bad > 0 THEN round(rain_sum, 2) WHEN rain_s IS NULL THEN NULL
             ELSE CAST(sign(rain_s) * ((abs(rain_s) + 5000000000) // 10000000000)
                  AS DOUBLE) / 100 END AS total_rainfall,
        CASE WHEN wind_bad > 0 THEN round(wind_avg, 2) WHEN wind_n = 0 THEN NULL
             ELSE CAST(sign(m_wind) * ((abs(m_wind) + 50000000000000) // 100000000000000)
                  AS DOUBLE) / 100 END AS wind_speed
    FROM (
        SELECT *,
            CASE WHEN temp_n > 0 THEN sign(temp_s) * ((abs(temp_s) * 20000 + temp_n)
                 // (2 * temp_n)) END AS m_temp,
            CASE WHEN wind_n > 0 THEN sign(wind_s) * ((abs(wind_s) * 20000 + wind_n)
                 // (2 * wind_n)) END AS m_wind
        FROM hourly)
),
precipitation AS (
    SELECT date_time_key, region, state, "month", "year", total_rainfall,
        CASE WHEN total_rainfall < 20 THEN 0.9 WHEN total_rainfall < 50 THEN 0.5
             ELSE 0.1 END::DOUBLE AS drought_index,
        CASE WHEN total_rainfall > 100 THEN 1.0 WHEN total_rainfall > 50 THEN 0.5
             ELSE 0.0 END::DOUBLE AS flood_risk
    FROM hourly_rounded
),
baseline AS (
    SELECT CASE WHEN bad > 0 THEN a WHEN n = 0 THEN NULL
                ELSE CAST(concat(CASE WHEN m < 0 THEN '-' ELSE '' END,
                          CAST(abs(m) // 10000000000000000 AS VARCHAR), '.',
                          lpad(CAST(abs(m) % 10000000000000000 AS VARCHAR), 16, '0'))
                     AS DOUBLE) END AS baseline_temp
    FROM (SELECT *, CASE WHEN n > 0 THEN sign(s) * ((abs(s) * 20000 + n) // (2 * n)) END AS m
          FROM (SELECT sum(temp_units) AS s, count(temp_units) AS n, avg(temperature) AS a,
                       count(temperature) FILTER (WHERE temp_units IS NULL) AS bad
                FROM wide))
),
monthly AS (
    SELECT region, state, "month", "year",
        count(temperature) FILTER (WHERE temp_units IS NULL) AS temp_bad,
        sum(temp_units) AS temp_s, count(temp_units) AS temp_n, avg(temperature) AS temp_avg,
        count(rainfall_hourly) FILTER (WHERE rain_units IS NULL) AS rain_bad,
        sum(rain_units) AS rain_s, sum(rainfall_hourly) AS rain_sum,
        count(*) FILTER (WHERE rainfall_hourly > 0) AS rainy_hours,
        count(DISTINCT CASE WHEN rainfall_hourly > 0 THEN "date" END) AS rainy_dates
    FROM wide
    GROUP BY region, state, "month", "year"
),
monthly_rounded AS (
    SELECT region, state, "month", "year", rainy_hours, rainy_dates,
        CASE WHEN temp_bad > 0 THEN round(temp_avg, 1) WHEN temp_n = 0 THEN NULL
             ELSE CAST(sign(m_temp) * ((abs(m_temp) + 500000000000000) // 1000000000000000)
                  AS DOUBLE) / 10 END AS avg_temp_monthly,
        CASE WHEN rain_bad > 0 THEN round(rain_sum, 1) WHEN rain_s IS NULL THEN NULL
             ELSE CAST(sign(rain_s) * ((abs(rain_s) + 50000000000) // 100000000000)
                  AS DOUBLE) / 10 END AS total_rainfall_monthly
    FROM (
        SELECT *,
            CASE WHEN temp_n > 0 THEN sign(temp_s) * ((abs(temp_s) * 20000 + temp_n)
                 // (2 * temp_n)) END AS m_temp
        FROM monthly)
),
events AS (
    SELECT date_time_key, region, state, alert_type AS event_type, CAST(1 AS INTEGER) AS duration,
        severity, "year"
    FROM wide
    WHERE alert_type IS NOT NULL AND alert_type <> 'normal'
)
