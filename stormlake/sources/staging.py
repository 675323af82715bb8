"""Intermediate tables in the cluster's shared checkpoint folder.

A job that feeds several writes from one expensive frame stages it once as
ZSTD-compressed Parquet below ``spark.checkpoint.dir`` and reads it back: the lineage is
cut, a lost executor recomputes from the staged files, and every consumer
reads only the columns it needs.  The job removes the folder it created once
its writes are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormlake.session import new_work_dir


def stage(spark: SparkSession, df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh staging folder; the staged frame and its folder."""
    path = new_work_dir(spark, f"staged-{label}")
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def drop_staged(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created with ``stage``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
