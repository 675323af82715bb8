"""Plain-SQL restatements of the jobs, for checking them with an independent engine.

``sql/layers.sql`` restates the shared layers (ingest, standardize, clean,
star, marts) as the body of a ``WITH`` clause; each other file in ``sql/`` is
the final ``SELECT`` of the job of the same name in ``stormlake.plans.jobs``.
The statements are written in DuckDB's dialect and read the three landed
tables as views named ``weather_feed``, ``feed_files`` and ``bronze_readings``.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("stormlake.plans").joinpath("sql")


def _read(name: str) -> str:
    return _SQL.joinpath(f"{name}.sql").read_text(encoding="utf-8")


def restated_names() -> list[str]:
    """Jobs that have a plain-SQL restatement."""
    names = [p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "layers")


def restated_sql(name: str) -> str:
    """The complete statement for job ``name``: shared layers, then its query.

    Streaming jobs see the feed alone, so for them the stored bronze is empty.
    """
    stored = ("bronze_readings AS (SELECT * FROM main.bronze_readings WHERE false),\n"
              if name.startswith("streaming_") else "")
    return "WITH\n" + stored + _read("layers") + "\n" + _read(name)
