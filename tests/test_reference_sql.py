"""Every job equals its plain-SQL restatement run by DuckDB on the same tables."""

import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from stormlake.plans import jobs
from stormlake.plans.restated_sql import restated_names, restated_sql

#: Jobs whose unrounded figures pass through square roots or sines; nine digits must agree.
FITTED = {"neighbour_temperature_check", "rain_return_levels", "daily_rain_grid"}
TABLES = ["weather_feed", "feed_files", "bronze_readings"]


def _norm(value, digits=None):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else f"{value:.{digits}g}" if digits else repr(value)
    if isinstance(value, decimal.Decimal):
        return repr(float(value))
    return repr(value)


def _rows(rows, digits=None):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", restated_names())
def test_job_equals_sql(spark, folder, name):
    path, con = folder
    got = getattr(jobs, name)(spark, path)
    expected = con.sql(restated_sql(name))
    assert got.columns == expected.columns
    digits = 9 if name in FITTED else None
    assert _rows(got.collect(), digits) == _rows(expected.fetchall(), digits)
