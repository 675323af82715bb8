"""A small landed feed with one row per rule, and helpers to run it through the layers.

Every station, reading and file below is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stormlake.schemas import RAW_COLUMNS

FILE_PATH = "landing/se/A701/2021/A701_20210115_1d.csv"


def feed_row(indice, data, hora, region, state, code, lat, lon, temp, humidity, wind, rain,
             direction, tmin=None, tmax=None, gust=None, file_id=1):
    """One landed line; unspecified fields are NULL, pressure 1000 and radiation 0."""
    values = dict.fromkeys(RAW_COLUMNS)
    values.update({
        "indice": indice, "data": data, "hora": hora, "region": region, "state": state,
        "station_code": code, "latitude": lat, "longitude": lon,
        "temp_ar_bulbo_seco_c": temp, "umidade_rel_pct": humidity,
        "vento_velocidade_ms": wind, "precipitacao_total_mm": rain,
        "vento_direcao_gr": direction, "pressao_estacao_mb": "1000",
        "radiacao_global_kj_m2": "0", "temp_min_c": tmin, "temp_max_c": tmax,
        "vento_rajada_max_ms": gust,
    })
    return (file_id, *[values[c] for c in RAW_COLUMNS])


GOLDEN_ROWS = [
    feed_row("1", "2021-01-15", "12:00", "SE", "SP", "A701", "-23.5", "-46.5", "25", "70", "8",
             "20", "90", tmin="24.5", tmax="26", gust="12"),
    feed_row("2", "2021-01-15", "12:00", "SE", "SP", "A702", "-22.5", "-47", "41", "95", "16",
             "30", "180", tmin="-9999", tmax="42.125", gust="20.5"),
    feed_row("2", "2021-01-15", "12:00", "SE", "SP", "A702", "-22.5", "-47", "41", "95", "16",
             "30", "180", tmin="-9999", tmax="42.125", gust="20.5"),
    feed_row("3", "\t2021-01-15", "13:00", " SE ", "SP", "A701", "-23.5", "-46.5", "40", "91",
             None, "100.5", None),
    feed_row("4", "2021-07-01", "00:00", "S", "RS", "A801", "-30", "-51", "-20", "0", "15.5",
             None, "270"),
    feed_row("5", "2021-07-01", "01:00", "S", "RS", "A801", "-30", "-51", "10", "40", "3", "0",
             "45"),
    feed_row("6", "2021-07-01", "01:00", "N", "AM", "A101", None, "-60", "24", "90", "15", "100",
             "0"),
    feed_row("7", "2021-02-30", "02:00", "S", "RS", "A801", "-30", "-51", "10", "40", "3", "0",
             "45"),
    feed_row("8", "2021-07-01", "02:00", " ", "RS", "A801", "-30", "-51", "10", "40", "3", "0",
             "45"),
    feed_row("9", "2021-07-01", None, "S", "RS", "A801", "-30", "-51", "10", "40", "3", "0", "45"),
    feed_row("10", "2021-07-01", "02:00", "S", "RS", "A801", "-30", "-51", "10", "40", "3",
             "-9999", "45"),
    feed_row("11", "2021-07-01", "02:00", "S", "RS", "A801", "-30", "-51", "abc", "40", "3", "0",
             "45"),
    feed_row("12", "2021-07-01", "02:00", "S", "RS", "A801", "-30", "-51", "10", "100.5", "3",
             "0", "45"),
]

FEED_SCHEMA = T.StructType([T.StructField("file_id", T.LongType())]
                           + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("file_path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("header", T.ArrayType(T.StringType()))])


def feed_frames(spark: SparkSession, rows=GOLDEN_ROWS, paths=None) -> tuple[DataFrame, DataFrame]:
    """The landed-rows table and its delivered-files table."""
    import datetime
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    ids = sorted({r[0] for r in rows})
    paths = paths or {i: FILE_PATH if i == 1 else f"landing/x/{i}.csv" for i in ids}
    files = spark.createDataFrame(
        [(i, paths[i], datetime.datetime(2021, 7, 2, 0, 0, i), list(RAW_COLUMNS)) for i in ids],
        FILES_SCHEMA)
    return feed, files
