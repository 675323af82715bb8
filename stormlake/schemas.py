"""Column names, declared table schemas and sort orders of every layer.

The raw feed arrives as CSV text whose fields are bound by position to one
canonical header.  Every later layer has a fixed, declared schema so that a
writer can check and cast a frame by column name before it replaces a table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 raw feed columns, in the canonical header order of a delivered file.
RAW_COLUMNS = [
    "indice", "data", "hora",
    "precipitacao_total_mm",
    "pressao_estacao_mb", "pressao_max_mb", "pressao_min_mb",
    "radiacao_global_kj_m2",
    "temp_ar_bulbo_seco_c", "temp_ponto_orvalho_c",
    "temp_max_c", "temp_min_c",
    "orvalho_max_c", "orvalho_min_c",
    "umidade_rel_pct", "umidade_rel_max_pct", "umidade_rel_min_pct",
    "vento_direcao_gr", "vento_rajada_max_ms", "vento_velocidade_ms",
    "state", "station", "station_code",
    "latitude", "longitude", "height",
    "region",
]

# Raw feed name -> canonical name used from the silver layer on.
RAW_TO_CANONICAL = {
    "indice": "observation_id",
    "data": "date",
    "hora": "hour",
    "precipitacao_total_mm": "rainfall_hourly",
    "pressao_estacao_mb": "pressure",
    "pressao_max_mb": "pressure_max",
    "pressao_min_mb": "pressure_min",
    "radiacao_global_kj_m2": "solar_radiation",
    "temp_ar_bulbo_seco_c": "temperature",
    "temp_ponto_orvalho_c": "dew_point",
    "temp_max_c": "temperature_max",
    "temp_min_c": "temperature_min",
    "orvalho_max_c": "dew_point_max",
    "orvalho_min_c": "dew_point_min",
    "umidade_rel_pct": "humidity",
    "umidade_rel_max_pct": "humidity_max",
    "umidade_rel_min_pct": "humidity_min",
    "vento_direcao_gr": "wind_direction",
    "vento_rajada_max_ms": "wind_gust",
    "vento_velocidade_ms": "wind_speed",
    "state": "state",
    "station": "station_name",
    "station_code": "station_code",
    "latitude": "latitude",
    "longitude": "longitude",
    "height": "elevation_m",
    "region": "region",
}

# The 17 hourly measures in canonical order.
MEASURES = [
    "rainfall_hourly", "pressure", "pressure_max", "pressure_min",
    "solar_radiation", "temperature", "dew_point",
    "temperature_max", "temperature_min", "dew_point_max", "dew_point_min",
    "humidity", "humidity_max", "humidity_min",
    "wind_direction", "wind_gust", "wind_speed",
]

# Every column that becomes a double when bronze text is standardized.
NUMERIC_COLUMNS = MEASURES + ["latitude", "longitude", "elevation_m"]

# Canonical column order of a renamed bronze row.
CANONICAL_COLUMNS = (
    ["observation_id", "date", "hour"]
    + MEASURES
    + ["state", "station_name", "station_code", "latitude", "longitude",
       "elevation_m", "region", "source_file"]
)

LABEL_COLUMNS = ["temp_category", "humidity_category", "wind_level",
                 "alert_type", "severity"]

# The 33 columns of a standardized (and of a cleaned) reading.
READING_COLUMNS = CANONICAL_COLUMNS + LABEL_COLUMNS

ERROR_REASON = "invalid_or_missing_required_fields"


def _strings(names):
    return [T.StructField(n, T.StringType()) for n in names]


# Bronze: the 26 raw columns other than region, lineage, parsed date, region.
BRONZE_SCHEMA = T.StructType(
    _strings([c for c in RAW_COLUMNS if c != "region"])
    + [T.StructField("source_file", T.StringType()),
       T.StructField("parsed_date", T.DateType()),
       T.StructField("region", T.StringType())]
)

QUARANTINE_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields
    + [T.StructField("error_reason", T.StringType()),
       T.StructField("ingestion_timestamp", T.TimestampType())]
)

# The raw CSV line: 27 text fields bound by position.
RAW_CSV_SCHEMA = T.StructType(_strings(RAW_COLUMNS))


_TYPES = {"STRING": T.StringType(), "DOUBLE": T.DoubleType(), "INT": T.IntegerType(),
          "BIGINT": T.LongType(), "DATE": T.DateType(), "TIMESTAMP": T.TimestampType()}


def _schema(spec: str) -> T.StructType:
    """A flat schema from ``name TYPE, name TYPE, ...`` without needing a session."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


_FACT_MEASURES = (
    "rainfall_hourly DOUBLE, pressure DOUBLE, pressure_max DOUBLE, pressure_min DOUBLE, "
    "solar_radiation DOUBLE, temperature DOUBLE, temperature_max DOUBLE, "
    "temperature_min DOUBLE, dew_point DOUBLE, dew_point_max DOUBLE, dew_point_min DOUBLE, "
    "humidity DOUBLE, humidity_max DOUBLE, humidity_min DOUBLE, wind_direction DOUBLE, "
    "wind_speed DOUBLE, wind_gust DOUBLE"
)

SILVER_SCHEMAS = {
    "dim_location": _schema(
        "location_key STRING, station_code STRING, region STRING, state STRING, "
        "latitude DOUBLE, longitude DOUBLE"),
    "dim_date_time": _schema(
        "date_time_key STRING, date DATE, hour STRING, day INT, month INT, year INT, "
        "season STRING"),
    "dim_weather_condition": _schema(
        "condition_key STRING, temp_category STRING, humidity_category STRING, "
        "wind_level STRING"),
    "dim_alert": _schema("alert_key STRING, alert_type STRING, severity STRING"),
    "fact_hourly_observation": _schema(
        "fact_key STRING, observation_id STRING, date_time_key STRING, location_key STRING, "
        "condition_key STRING, alert_key STRING, source_file STRING, " + _FACT_MEASURES),
}

GOLD_SCHEMAS = {
    "weather_aggregate": _schema(
        "date_time_key STRING, region STRING, state STRING, avg_temp DOUBLE, "
        "min_temp DOUBLE, max_temp DOUBLE, total_rainfall DOUBLE, wind_speed DOUBLE, "
        "max_gust DOUBLE, dominant_direction STRING"),
    "precipitation_analysis": _schema(
        "date_time_key STRING, region STRING, state STRING, total_rainfall DOUBLE, "
        "drought_index DOUBLE, flood_risk DOUBLE"),
    "extreme_events": _schema(
        "date_time_key STRING, region STRING, state STRING, event_type STRING, "
        "duration INT, severity STRING"),
    "monthly_climate_snapshot": _schema(
        "region STRING, state STRING, month INT, year INT, avg_temp_monthly DOUBLE, "
        "total_rainfall_monthly DOUBLE, rainy_days_count BIGINT, temp_anomaly DOUBLE"),
    "regional_risk_daily": _schema(
        "day INT, month INT, year INT, region STRING, state STRING, alert_type STRING, "
        "cumulative_alert_duration INT, risk_index_score DOUBLE"),
    "extreme_event_yearly": _schema(
        "year INT, region STRING, state STRING, extreme_event_count BIGINT, "
        "total_event_duration BIGINT, avg_severity DOUBLE"),
    "weather_monthly": _schema(
        "date_time_key STRING, month INT, year INT, region STRING, state STRING, "
        "avg_rainfall DOUBLE, drought_level DOUBLE"),
}

# Declared storage order of each table; tables without one are written as they come.
SORT_KEYS = {
    "dim_location": ["location_key"],
    "dim_date_time": ["date", "hour"],
    "dim_weather_condition": ["condition_key"],
    "dim_alert": ["alert_key"],
    "fact_hourly_observation": ["date_time_key", "location_key"],
    "weather_aggregate": ["date_time_key"],
    "precipitation_analysis": ["date_time_key"],
    "extreme_events": ["date_time_key", "event_type"],
    "weather_monthly": ["date_time_key"],
}

SILVER_TABLES = list(SILVER_SCHEMAS)
GOLD_TABLES = list(GOLD_SCHEMAS)
