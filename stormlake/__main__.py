"""Run one job over a data folder: ``python -m stormlake JOB DATA_DIR [--out PATH | --show N]``.

Under ``spark-submit`` the session comes from the submit configuration; the
job's result is written as Parquet to ``--out`` (replacing it) or shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from stormlake.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stormlake", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"stormlake-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").option("compression", "zstd").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
